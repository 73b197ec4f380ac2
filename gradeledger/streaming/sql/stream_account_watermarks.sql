-- Each student's newest session and its last term.
SELECT student_number, session_id AS last_session_id, staged_at AS last_staged_at, term_code AS last_term,
       max(term_code) OVER (PARTITION BY student_number) AS highest_term, last_term < highest_term AS moved_back
FROM staged_grades
QUALIFY row_number() OVER (PARTITION BY student_number ORDER BY staged_at DESC, session_id DESC, term_code DESC) = 1
