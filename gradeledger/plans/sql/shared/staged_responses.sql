-- Staged portal rows, timed by the last response of their session.
SELECT * FROM ($stage_portal_responses)
JOIN (SELECT session_id, student_number, max(fetched_at) AS staged_at FROM portal_responses GROUP BY ALL)
    USING (session_id, student_number)
