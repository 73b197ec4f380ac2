-- Semester averages over the rows of `counted`, labelled from all versions of the term.
WITH averages AS (
    SELECT student_number, term_code, $weighted_grade AS general_weighted_average, sum(units)::INT AS total_units
    FROM counted GROUP BY ALL HAVING sum(units) <> 0
), labels AS (
    SELECT student_number, term_code, max(program) AS program, max(academic_level) AS year_level,
           max(remarks) AS remarks, max(semester) AS semester, max(school_year) AS school_year
    FROM grade_versions GROUP BY ALL
)
SELECT student_number, program, year_level, general_weighted_average, total_units,
       $published_honors AS academic_honors, term_code, remarks, semester, school_year
FROM averages JOIN labels USING (student_number, term_code)
