-- Semester averages of the first-write store, from raw marks in millionths.
WITH terms AS (
    SELECT student_number, term_code, max(program) AS program, max(academic_level) AS year_level, max(remarks) AS remarks,
           max(semester) AS semester, max(school_year) AS school_year, sum(units)::INT AS total_units,
           sum(units * (final_average::DECIMAL(18, 6) * 1000000)::BIGINT) AS points
    FROM legacy_grades GROUP BY ALL
)
SELECT student_number, program, year_level,
       ((points + 500 * total_units) // nullif(1000 * total_units, 0)) / 1000 AS general_weighted_average, total_units,
       $published_honors AS academic_honors, term_code, remarks, semester, school_year
FROM terms WHERE total_units <> 0 AND points IS NOT NULL
