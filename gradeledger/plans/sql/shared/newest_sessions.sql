-- The rows of each student's newest staged session.
SELECT * FROM staged_grades
QUALIFY rank() OVER (PARTITION BY student_number ORDER BY staged_at DESC, session_id DESC) = 1
