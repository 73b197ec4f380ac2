-- Versions and results per term after exactly one load.
SELECT student_number, term_code, count(*) AS version_rows, max(entry_number) AS highest_entry,
       general_weighted_average, academic_honors
FROM ($bronze_load) LEFT JOIN ($semestral_grades_upsert) USING (student_number, term_code)
GROUP BY ALL
