-- The served metrics after loading the outstanding terms of sessions that call the portal.
WITH wanted AS MATERIALIZED (
    FROM ($staged_responses) SEMI JOIN ($outstanding_terms) USING (student_number, term_code)
    WHERE session_id IN (SELECT session_id FROM ($request_categories) WHERE user_category IN ('NEW_USER', 'RETURNING_USER'))
)
SELECT student_number, term_code, year_level, semester, general_weighted_average, academic_honors, is_new
FROM (WITH staged_grades AS (FROM wanted) FROM ($merged_metrics))
WHERE student_number IN (SELECT student_number FROM login_requests)
