-- Accounts with the last term of each student's newest session.
WITH sessions AS (
    SELECT student_number, staged_at, session_id, max(program) AS program, max(term_code)::VARCHAR AS last_term
    FROM staged_grades GROUP BY ALL
), extracted AS (
    SELECT student_number, first(program ORDER BY staged_at, session_id) AS program,
           last(last_term ORDER BY staged_at, session_id) AS last_term
    FROM sessions GROUP BY ALL
)
SELECT student_number, account.program, coalesce(extracted.last_term, account.last_term) AS last_term,
       if(extracted.last_term IS NULL, 'kept', 'updated') AS action
FROM student_accounts account LEFT JOIN extracted USING (student_number)
UNION ALL
SELECT *, 'inserted' FROM extracted ANTI JOIN student_accounts USING (student_number)
