-- Terms whose honors differ before and after the merge.
SELECT student_number, term_code, coalesce(old.academic_honors, 'None') AS old_honors, new.academic_honors AS new_honors,
       old.general_weighted_average AS old_average, new.general_weighted_average AS new_average,
       CASE WHEN old_honors = 'None' THEN 'gained' WHEN new_honors = 'None' THEN 'lost'
            WHEN old_honors = 'Dean''s lister' THEN 'raised' ELSE 'lowered' END AS change
FROM ($semestral_grades_upsert) new LEFT JOIN ($semestral_grades) old USING (student_number, term_code)
WHERE old_honors <> new_honors
