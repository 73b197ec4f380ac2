-- The two designs' semester results side by side.
SELECT student_number, term_code, l.general_weighted_average AS legacy_average,
       v.general_weighted_average AS versioned_average, l.academic_honors AS legacy_honors,
       v.academic_honors AS versioned_honors,
       CASE WHEN versioned_honors IS NULL THEN 'legacy_only' WHEN legacy_honors IS NULL THEN 'versioned_only'
            WHEN legacy_honors <> versioned_honors THEN 'honors_differ'
            WHEN legacy_average <> versioned_average THEN 'average_differs' ELSE 'equal' END AS finding,
       CASE WHEN finding NOT LIKE '%only' THEN l.year_level IS DISTINCT FROM v.year_level END AS level_differs
FROM ($student_metrics) l FULL JOIN ($semestral_grades) v USING (student_number, term_code)
