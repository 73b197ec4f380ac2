-- Each login with the responses of its first five minutes.
SELECT l.session_id, l.student_number, count(DISTINCT response_id) AS responses,
       count(DISTINCT c.term) AS terms_answered, max(fetched_at) AS last_fetched_at,
       CASE WHEN responses = 0 THEN 'no_response'
            WHEN terms_answered = (SELECT count(*) FROM term_calendar) THEN 'complete' ELSE 'partial' END AS state
FROM login_requests l
LEFT JOIN portal_responses r
       ON l.session_id = r.session_id AND epoch_us(fetched_at) - epoch_us(requested_at) BETWEEN 0 AND 300000000
LEFT JOIN term_calendar c ON r.term = c.term
WHERE connect_error IS NULL GROUP BY l.session_id, l.student_number
