-- The yearly table built anew over the loaded store.
WITH loaded AS ($bronze_load)
SELECT *, student_number IN (SELECT student_number FROM loaded WHERE is_new) AS refreshed
FROM (WITH grade_versions AS (FROM loaded) FROM ($academic_years))
