-- Listed students with their rank on the term's list.
SELECT term_code, student_number, academic_honors,
       (rank() OVER (PARTITION BY term_code, academic_honors ORDER BY general_weighted_average))::INT AS list_rank,
       program, year_level, general_weighted_average, total_units
FROM ($semestral_grades) WHERE academic_honors <> 'None'
