-- The program named on each session's last page.
WITH pieces AS ($page_pieces),
last_pages AS (
    SELECT DISTINCT session_id, student_number, response_id FROM portal_responses
    WHERE response_id IN (SELECT response_id FROM ($response_envelopes) WHERE outcome = 'page')
    QUALIFY rank() OVER (PARTITION BY session_id, student_number ORDER BY fetched_at DESC, response_id DESC) = 1
), starts AS (
    SELECT response_id, min(place) AS opened, arg_min(name, place) AS element FROM pieces
    WHERE list_contains(string_split(regexp_extract(tag, '(?i:class)=["'']([^"'']*)', 1), ' '), 'form-control')
    GROUP BY ALL
), spans AS (
    SELECT response_id, opened, min(place) AS closed FROM starts JOIN pieces USING (response_id)
    WHERE place > opened AND name = '/' || element GROUP BY ALL
), texts AS (
    SELECT response_id, regexp_replace(string_agg(text, '' ORDER BY place), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS text
    FROM spans JOIN pieces USING (response_id) WHERE place >= opened AND place < closed GROUP BY ALL
)
SELECT session_id, student_number, response_id, 'Bachelor' || string_split(text, 'Bachelor')[-1] AS program
FROM last_pages LEFT JOIN texts USING (response_id)
