-- Each page cut into its tags, every tag with the decoded text that follows it and the row and cell it lies in.
WITH tokens AS (
    SELECT response_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT response_id,
               regexp_extract_all(regexp_replace(fragment, '(?s)<!--.*?-->', '', 'g'), '</?[A-Za-z][^>]*>[^<]*') AS found
        FROM ($response_envelopes)
    )
), pieces AS (
    SELECT response_id, place, regexp_extract(token, '^<[^>]*>') AS tag,
           lower(regexp_extract(token, '^<(/?\w+)', 1)) AS name,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(regexp_replace(token, '^<[^>]*>', ''), '&#?\w+;|[^&]+|&'),
               lambda part: CASE
                   WHEN regexp_full_match(part, '&#\d+;') THEN chr(part[3:-2]::INT)
                   WHEN regexp_full_match(part, '&#x\w+;') THEN chr(('0' || part[3:-2])::INT)
                   ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                      '&nbsp;': chr(160), '&ntilde;': chr(241)}[part], part) END
           ), ''), '') AS text
    FROM tokens
)
SELECT *, regexp_replace(text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS stripped,
       count(*) FILTER (name = 'tr') OVER so_far AS row_index,
       max(place) FILTER (name IN ('td', 'th', '/td', '/th')) OVER so_far AS cell,
       arg_max(name, place) FILTER (name IN ('td', 'th', '/td', '/th')) OVER so_far AS cell_kind
FROM pieces
WINDOW so_far AS (PARTITION BY response_id ORDER BY place)
