-- The first-write store with the earliest staged row of every key that it lacked.
WITH accepted AS (
    SELECT *, school_year - min(school_year) OVER (PARTITION BY student_number, staged_at, session_id) + 1 AS study_year
    FROM staged_grades WHERE greatest(length(program), length(code), length(descriptive), length(remarks)) <= 100
)
SELECT *, NULL::BIGINT AS session_id FROM legacy_grades
UNION ALL
SELECT student_number, program, if(study_year <= 4, study_year, NULL), subject_number, code, descriptive, units,
       final_average, equivalent_grade, remarks, semester, school_year, term_code, session_id
FROM accepted ANTI JOIN legacy_grades USING (student_number, term_code, subject_number)
QUALIFY row_number() OVER (PARTITION BY student_number, term_code, subject_number
                           ORDER BY staged_at, session_id, code, program, descriptive, units, final_average,
                                    equivalent_grade, remarks) = 1
