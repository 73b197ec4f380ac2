-- Honors counts by term and program, with subtotals.
SELECT ['term_program', 'term', 'program', 'campus'][grouping(term_code, program) + 1] AS scope, term_code, program,
       count(*) AS student_terms, count(DISTINCT student_number) AS students,
       count(*) FILTER (academic_honors = 'President''s lister') AS presidents,
       count(*) FILTER (academic_honors = 'Dean''s lister') AS deans,
       (presidents + deans) / student_terms AS honors_rate, avg(general_weighted_average) AS mean_average
FROM ($semestral_grades) GROUP BY CUBE (term_code, program) HAVING count(*) > 0
