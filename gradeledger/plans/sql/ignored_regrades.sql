-- First-write rows whose attempt was last extracted with another grade.
WITH newest AS (
    FROM staged_grades WHERE equivalent_grade IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_number, term_code, code
                               ORDER BY staged_at DESC, session_id DESC, equivalent_grade) = 1
)
SELECT student_number, term_code, stored.subject_number, code, stored.equivalent_grade AS stored_grade,
       newest.equivalent_grade AS newest_grade, session_id, staged_at,
       (stored_grade > 3) <> (newest_grade > 3) AS flips_outcome
FROM legacy_grades stored JOIN newest USING (student_number, term_code, code)
WHERE stored_grade IS DISTINCT FROM newest_grade
