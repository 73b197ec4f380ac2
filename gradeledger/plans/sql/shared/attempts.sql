-- The version that counts for each student, term and code.
SELECT * FROM grade_versions
QUALIFY row_number() OVER (PARTITION BY student_number, term_code, code
                           ORDER BY entry_number DESC, equivalent_grade, subject_number) = 1
