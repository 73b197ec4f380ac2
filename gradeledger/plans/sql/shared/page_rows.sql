-- Every tr element with the texts of its td cells.
WITH pieces AS ($page_pieces),
cells AS (
    SELECT response_id, row_index, cell, string_agg(stripped, '' ORDER BY place) AS text
    FROM pieces WHERE cell_kind = 'td' GROUP BY ALL
)
SELECT response_id, row_index::INT AS row_index, session_id, student_number, term, cells,
       coalesce(len(cells) = 8 AND regexp_full_match(cells[1], '\p{Nd}+\.'), false) AS is_grade_row
FROM (SELECT response_id, row_index FROM pieces WHERE name = 'tr')
LEFT JOIN (SELECT response_id, row_index, list(text ORDER BY cell) AS cells FROM cells GROUP BY ALL)
    USING (response_id, row_index)
JOIN (SELECT DISTINCT response_id, session_id, student_number, term FROM portal_responses) USING (response_id)
