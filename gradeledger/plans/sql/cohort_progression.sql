-- Every entering class in every year since.
WITH terms AS ($semestral_grades_corrected), members AS (
    SELECT student_number, min(school_year) AS cohort_year, first(program ORDER BY term_code) AS entry_program
    FROM terms GROUP BY ALL
), years AS (
    SELECT student_number, school_year, last(program ORDER BY term_code) AS program,
           sum(general_weighted_average) AS total, count(*) AS terms
    FROM terms GROUP BY ALL
)
SELECT cohort_year, entry_program, school_year, count(*) AS cohort_size, count(terms) AS enrolled,
       count(terms) / count(*) AS retention, count(*) FILTER (program <> entry_program) AS shifted,
       sum(total) / sum(terms) AS mean_average
FROM (SELECT *, unnest(generate_series(cohort_year, (SELECT max(school_year) FROM terms)))::INT AS school_year FROM members)
LEFT JOIN years USING (student_number, school_year)
GROUP BY ALL
