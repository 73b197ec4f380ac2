-- The yearly table merged with the roll-up of the merged semester table.
WITH loaded AS ($bronze_load), old AS ($academic_years), merged AS ($semestral_grades_upsert),
new AS (WITH grade_versions AS (FROM loaded), semesters AS (FROM merged) FROM ($years_of_semesters)),
updated AS (
    SELECT old.* REPLACE (new.general_weighted_average AS general_weighted_average,
                          new.cumulative_average AS cumulative_average, new.total_units AS total_units,
                          new.academic_awards AS academic_awards, new.school_year_status AS school_year_status)
    FROM old JOIN new USING (student_number, year_level)
    WHERE abs(old.general_weighted_average - new.general_weighted_average) > 1e-9
       OR old.school_year_status <> new.school_year_status
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'kept' FROM old ANTI JOIN updated USING (student_number, year_level)
UNION ALL
SELECT *, 'inserted' FROM new ANTI JOIN old USING (student_number, year_level)
