-- Ranks by running average within program, school year and level.
SELECT student_number, year_level, program, school_year, cumulative_average,
       (rank() OVER (class ORDER BY round(cumulative_average, 9)))::INT AS class_rank,
       count(*) OVER class AS class_size, class_rank <= ceil(class_size / 10) AS top_tenth
FROM ($academic_years) WINDOW class AS (PARTITION BY program, school_year, year_level)
