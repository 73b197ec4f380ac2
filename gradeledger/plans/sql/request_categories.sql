-- Each login's category and portal calls.
WITH needs AS (SELECT student_number, count(*) AS terms, min(term_code) AS oldest FROM ($outstanding_terms) GROUP BY ALL)
SELECT DISTINCT session_id, student_number,
       CASE WHEN account.student_number IS NOT NULL AND oldest = newest THEN 'CACHED_USER'
            WHEN connect_error IS NOT NULL THEN 'PORTAL_ERROR'
            WHEN account.student_number IS NOT NULL THEN 'RETURNING_USER' ELSE 'NEW_USER' END AS user_category,
       coalesce(terms, 0)::INT AS terms_outstanding,
       if(user_category IN ('CACHED_USER', 'PORTAL_ERROR'), 0, terms_outstanding) AS terms_to_fetch
FROM (SELECT *, (SELECT max(term_code) FROM term_calendar) AS newest FROM login_requests)
LEFT JOIN student_accounts account USING (student_number) LEFT JOIN needs USING (student_number)
