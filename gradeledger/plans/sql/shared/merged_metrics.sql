-- The metrics table with the terms that the first-write load makes new.
WITH loaded AS ($first_write_load), stored AS ($student_metrics)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM (WITH legacy_grades AS (FROM loaded) FROM ($student_metrics))
ANTI JOIN stored USING (student_number, term_code)
