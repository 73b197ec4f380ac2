-- Each page's normalised headers against the expected ones.
WITH cells AS (
    SELECT response_id, cell, string_agg(text, '' ORDER BY place) AS text
    FROM ($page_pieces) WHERE cell_kind = 'th' GROUP BY ALL
), found AS (
    SELECT response_id,
           list(replace(lower(regexp_replace(text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' ', '_') ORDER BY cell) AS names
    FROM cells GROUP BY ALL
)
SELECT response_id, headers,
       list_filter(['#', 'code', 'descriptive', 'units', 'section', 'final_average', 'equivalent_grade', 'remarks'],
                   lambda name: NOT list_contains(headers, name)) AS missing,
       len(headers) = 8 AND len(missing) = 0 AS conforming
FROM (
    SELECT response_id, coalesce(names, []) AS headers
    FROM ($response_envelopes) LEFT JOIN found USING (response_id) WHERE outcome = 'page'
)
