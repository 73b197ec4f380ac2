-- Each login with its student's newest extraction up to then.
WITH extractions AS (
    SELECT student_number, staged_at, session_id, max(term_code) AS last_term, count(DISTINCT (term_code, code)) AS subjects
    FROM staged_grades GROUP BY ALL
)
SELECT r.session_id, r.student_number, x.session_id AS staged_session_id,
       (epoch_us(requested_at) - epoch_us(staged_at)) // 1000000 AS age_seconds, last_term, subjects
FROM login_requests r LEFT JOIN extractions x ON r.student_number = x.student_number AND staged_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY r.session_id ORDER BY staged_at DESC, x.session_id DESC) = 1
