-- Stored metrics whose term gains units in the first-write load.
WITH loaded AS ($first_write_load)
SELECT student_number, term_code, served.general_weighted_average AS served_average,
       rebuilt.general_weighted_average AS true_average, served.academic_honors AS served_honors,
       rebuilt.academic_honors AS true_honors, rebuilt.total_units - served.total_units AS missing_units
FROM ($student_metrics) served
JOIN (WITH legacy_grades AS (FROM loaded) FROM ($student_metrics)) rebuilt USING (student_number, term_code)
WHERE missing_units <> 0
