-- Newest staged grades that differ from a current stored one.
SELECT DISTINCT student_number, code, staged.term_code, staged.equivalent_grade AS new_grade,
       stored.term_code AS stored_term_code, stored.equivalent_grade AS stored_grade,
       entry_number + 1 AS next_entry, staged.term_code = stored.term_code AS same_term
FROM ($newest_sessions) staged JOIN ($latest_grade_versions) stored USING (student_number, code)
WHERE staged.equivalent_grade <> stored.equivalent_grade
