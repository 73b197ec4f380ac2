-- Each response once, as a page, an answer without a list, or a malformed body.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM portal_responses
)
SELECT response_id, session_id, student_number, term,
       CASE WHEN json_type(document, '$.list') = 'VARCHAR' THEN 'page'
            WHEN json_type(document) = 'ARRAY' THEN 'no_list'
            WHEN json_type(document) = 'OBJECT' AND NOT json_exists(document, '$.list') THEN 'no_list'
            ELSE 'malformed' END AS outcome,
       CASE WHEN outcome = 'page' THEN json_extract_string(document, '$.list') END AS fragment
FROM parsed
