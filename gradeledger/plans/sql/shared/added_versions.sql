-- The versions that `session_rows`, one session per student, add to `stored`.
WITH accepted AS (
    SELECT DISTINCT *, school_year - min(school_year) OVER (PARTITION BY student_number) + 1 AS study_year
    FROM session_rows
    WHERE equivalent_grade IS NOT NULL
      AND greatest(length(program), length(code), length(descriptive), length(remarks)) <= 100
), heads AS (
    SELECT student_number, code, entry_number AS highest, list(equivalent_grade) AS grades
    FROM (FROM stored QUALIFY entry_number = max(entry_number) OVER (PARTITION BY student_number, code))
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(len(list_filter(grades, lambda grade: grade <> equivalent_grade)) > 0, false) AS changed
    FROM accepted LEFT JOIN heads USING (student_number, code)
), numbered AS (
    SELECT *, CASE WHEN highest IS NULL THEN 1 WHEN changed THEN highest + 1 ELSE highest END AS entry_number
    FROM compared
    QUALIFY changed OR NOT bool_or(changed) OVER (PARTITION BY student_number, code, term_code)
)
SELECT student_number, program, if(study_year <= 4, study_year, NULL) AS academic_level, subject_number, code,
       descriptive, units, final_average, equivalent_grade, remarks, semester, school_year, term_code, entry_number,
       session_id
FROM numbered ANTI JOIN stored USING (student_number, term_code, subject_number, equivalent_grade, entry_number)
QUALIFY row_number() OVER (PARTITION BY student_number, term_code, subject_number, equivalent_grade, entry_number
                           ORDER BY code, program, descriptive, units, final_average, remarks) = 1
