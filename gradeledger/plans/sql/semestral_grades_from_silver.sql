-- Semester averages over the subjects of the merged silver table, labelled from the loaded store.
WITH counted AS ($silver_unnest), loaded AS ($bronze_load)
FROM (WITH grade_versions AS (FROM loaded) FROM ($semesters_of_counted))
