-- The yearly history of `metrics`.
WITH shown AS (
    SELECT *, list({'academic_level': year_level, 'semester': semester,
                    'school_year': school_year || ' - ' || (school_year + 1),
                    'general_weighted_average': round(general_weighted_average::DECIMAL(12, 3), 2)::DECIMAL(9, 2),
                    'total_units': total_units, 'academic_honors': academic_honors, 'remarks': remarks})
              OVER (PARTITION BY student_number ORDER BY term_code) AS so_far
    FROM metrics WHERE school_year IN (2024, 2025)
), years AS (
    SELECT student_number, school_year, max(program) AS program, max(year_level) AS year_level,
           avg(general_weighted_average) AS average, arg_max(so_far, term_code) AS student_stats
    FROM shown GROUP BY ALL
)
SELECT student_number, program, year_level, school_year, average AS general_weighted_average,
       avg(average) OVER (PARTITION BY student_number ORDER BY school_year) AS cumulative_average,
       if(len(student_stats) % 2 = 1, 'On-going', 'Finished') AS semester_status, student_stats,
       if(school_year = first_year + 4, 'Graduate', 'Undergraduate') AS academic_level
FROM years JOIN (SELECT student_number, min(school_year) AS first_year FROM metrics GROUP BY ALL) USING (student_number)
