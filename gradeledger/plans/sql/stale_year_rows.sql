-- Merged yearly rows that a rebuild does not confirm.
SELECT student_number, year_level, if(r.refreshed IS NULL, 'orphan', 'outdated') AS problem,
       if(problem = 'orphan', [], list_filter([
           if(m.academic_awards <> r.academic_awards, 'academic_awards', NULL),
           if(m.academic_level IS DISTINCT FROM r.academic_level, 'academic_level', NULL),
           if(abs(m.cumulative_average - r.cumulative_average) > 1e-9, 'cumulative_average', NULL),
           if(abs(m.general_weighted_average - r.general_weighted_average) > 1e-9, 'general_weighted_average', NULL),
           if(m.program IS DISTINCT FROM r.program, 'program', NULL),
           if(m.school_year <> r.school_year, 'school_year', NULL),
           if(m.school_year_status <> r.school_year_status, 'school_year_status', NULL),
           if(m.total_units <> r.total_units, 'total_units', NULL)], lambda name: name IS NOT NULL))
           AS stale_columns,
       m.cumulative_average
FROM ($standard_transform) m LEFT JOIN ($touched_students_refresh) r USING (student_number, year_level)
WHERE problem = 'orphan' OR len(stale_columns) > 0
