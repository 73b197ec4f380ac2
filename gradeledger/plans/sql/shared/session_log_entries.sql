-- The appended audit rows, without their generated id and time.
SELECT session_id, student_number, 'PORTAL_ERROR' AS user_category, 0::DOUBLE AS portal_latency_sec,
       0::DOUBLE AS total_session_sec, 0 AS rows_processed, 0 AS last_term,
       'Connection Failed: ' || left(connect_error, 50) AS status
FROM login_requests WHERE connect_error IS NOT NULL
UNION
SELECT session_id, student_number,
       if(student_number IN (SELECT student_number FROM student_accounts), 'RETURNING_USER', 'NEW_USER'),
       portal_latency_sec, (epoch_us(ended_at) - epoch_us(requested_at)) / 1e6, coalesce(served, 0)::INT, last_term,
       'SUCCESS'
FROM login_requests
JOIN (SELECT session_id, max(fetched_at) AS ended_at FROM portal_responses GROUP BY ALL) USING (session_id)
LEFT JOIN (SELECT session_id, max(term_code) AS last_term FROM ($stage_portal_responses) GROUP BY ALL) USING (session_id)
LEFT JOIN (SELECT student_number, count(*) AS served FROM ($semestral_grades) GROUP BY ALL) USING (student_number)
WHERE connect_error IS NULL
