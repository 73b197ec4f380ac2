-- The history table with the years that the merged metrics make new.
WITH stored_years AS ($student_history)
SELECT *, false AS is_new FROM stored_years
UNION ALL
SELECT *, true FROM (WITH metrics AS ($merged_metrics) FROM ($history_of_metrics))
ANTI JOIN stored_years USING (student_number, school_year)
