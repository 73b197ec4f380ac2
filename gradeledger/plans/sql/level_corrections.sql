-- Stored levels that differ from those counted from the student's true first year.
WITH entries AS (
    SELECT student_number, min(school_year) AS first_year
    FROM (FROM staged_grades UNION ALL BY NAME FROM legacy_grades) GROUP BY ALL
)
SELECT student_number, school_year, academic_level AS stored_level,
       if(school_year - first_year < 4, school_year - first_year + 1, NULL) AS true_level, first_year, count(*) AS wrong_rows
FROM legacy_grades JOIN entries USING (student_number)
WHERE stored_level IS DISTINCT FROM true_level GROUP BY ALL
