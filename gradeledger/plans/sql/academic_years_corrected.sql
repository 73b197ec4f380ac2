-- Corrected semesters rolled up by school year.
WITH years AS (
    SELECT student_number, school_year, year_level, avg(general_weighted_average) AS average, sum(total_units) AS units,
           sum(general_weighted_average * total_units) AS points,
           max(academic_honors) FILTER (semester = 1) AS first_half, max(academic_honors) FILTER (semester = 2) AS second_half
    FROM ($semestral_grades_corrected) GROUP BY ALL
)
SELECT student_number, school_year, year_level, average AS general_weighted_average,
       avg(average) OVER so_far AS cumulative_average,
       sum(points) OVER so_far / nullif(sum(units) OVER so_far, 0) AS weighted_cumulative_average,
       units::INT AS total_units,
       coalesce(first_half, 'On-going') || ' : ' || coalesce(second_half, 'On-going') AS academic_awards,
       if(second_half IS NULL, 'On-going', 'Finished') AS school_year_status
FROM years WINDOW so_far AS (PARTITION BY student_number ORDER BY school_year)
