-- The yearly roll-up of `semesters`, with first years from `grade_versions`.
WITH levels AS (
    SELECT student_number, year_level, max(program) AS program, avg(general_weighted_average) AS average,
           sum(total_units)::INT AS total_units, max(school_year) AS school_year,
           arg_max(academic_honors, term_code) FILTER (semester = 1) AS first_half,
           arg_max(academic_honors, term_code) FILTER (semester = 2) AS second_half
    FROM semesters GROUP BY ALL HAVING bool_or(semester = 1)
)
SELECT student_number, program, year_level, average AS general_weighted_average,
       avg(average) OVER (PARTITION BY student_number ORDER BY school_year, year_level) AS cumulative_average,
       total_units, first_half || ' : ' || coalesce(second_half, 'On-going') AS academic_awards,
       if(second_half IS NULL, 'On-going', 'Finished') AS school_year_status, school_year,
       CASE WHEN school_year - first_year BETWEEN 0 AND 2 THEN 'Undergraduate'
            WHEN school_year - first_year = 3 THEN 'Graduate' END AS academic_level
FROM levels
JOIN (SELECT student_number, min(school_year) AS first_year FROM grade_versions GROUP BY ALL) USING (student_number)
