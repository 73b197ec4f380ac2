-- A version for every session whose grade differs from its attempt's grade before.
WITH seen AS (
    SELECT student_number, term_code, code, school_year, staged_at, session_id, min(equivalent_grade) AS grade
    FROM staged_grades WHERE equivalent_grade IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT seen.*, coalesce(entry_number, 0) AS stored_entry,
           coalesce(lag(grade) OVER (PARTITION BY student_number, term_code, code ORDER BY staged_at, session_id),
                    equivalent_grade) AS previous_grade
    FROM seen LEFT JOIN ($attempts) USING (student_number, term_code, code)
), entries AS (
    SELECT student_number, min(school_year) AS first_year
    FROM (FROM staged_grades UNION ALL BY NAME FROM grade_versions) GROUP BY ALL
)
SELECT student_number, term_code, code,
       (stored_entry + row_number() OVER (PARTITION BY student_number, term_code, code
                                          ORDER BY staged_at, session_id))::INT AS entry_number,
       grade AS equivalent_grade, previous_grade,
       if(school_year - first_year < 4, school_year - first_year + 1, NULL) AS academic_level, session_id, staged_at
FROM compared JOIN entries USING (student_number) WHERE grade IS DISTINCT FROM previous_grade
