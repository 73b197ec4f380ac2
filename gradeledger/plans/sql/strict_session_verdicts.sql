-- Sessions judged by the rule that one bad row fails all of them.
WITH counts AS (
    SELECT session_id, student_number, count(*) FILTER (fate = 'staged') AS good_rows,
           count(*) FILTER (fate IN ('unknown_term', 'bad_header', 'bad_number')) AS bad_rows,
           max(term_code) FILTER (fate = 'staged') AS newest
    FROM (SELECT DISTINCT session_id, student_number FROM portal_responses)
    LEFT JOIN ($row_fates) USING (session_id, student_number) GROUP BY ALL
)
SELECT session_id, student_number, good_rows, bad_rows,
       CASE WHEN bad_rows > 0 THEN 'failed' WHEN good_rows = 0 THEN 'empty'
            WHEN program IS NULL THEN 'failed' ELSE 'loadable' END AS verdict,
       CASE WHEN verdict = 'loadable' THEN newest END AS last_term
FROM counts LEFT JOIN ($session_programs) USING (session_id, student_number)
