-- The typed rows that pass every cleaning rule.
SELECT session_id, student_number, program, subject_number::INT AS subject_number, code, descriptive,
       units::INT AS units, final_average::DOUBLE AS final_average, equivalent_grade::DOUBLE AS equivalent_grade,
       remarks, semester, school_year, term_code
FROM ($row_fates) JOIN ($session_programs) USING (session_id, student_number)
WHERE fate = 'staged'
