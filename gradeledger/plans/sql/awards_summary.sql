-- Each student's yearly awards and last standing.
SELECT student_number, last(program ORDER BY school_year, year_level) AS program,
       list(academic_awards ORDER BY school_year, year_level) AS awards,
       count(*) FILTER (school_year_status = 'Finished') AS finished_years,
       count(*) FILTER (academic_awards LIKE '%lister : %lister') AS full_honors_years,
       sum(total_units)::BIGINT AS total_units,
       last(cumulative_average ORDER BY school_year, year_level) AS cumulative_average,
       last(academic_level ORDER BY school_year, year_level) AS academic_level,
       finished_years > 0 AND bool_and(academic_awards NOT LIKE '%None%') AS always_listed
FROM ($academic_years) GROUP BY student_number
