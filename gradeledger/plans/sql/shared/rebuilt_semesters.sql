-- The semester table built anew over the loaded store.
WITH loaded AS ($bronze_load) FROM (WITH grade_versions AS (FROM loaded) FROM ($semestral_grades))
