-- Every reported year from each student's first, with what the student has in it.
WITH spans AS (
    SELECT student_number, min(school_year) AS first_year, max(school_year) AS last_year FROM grade_versions GROUP BY ALL
), counts AS (
    SELECT student_number, school_year, count(DISTINCT term_code) AS terms, count(DISTINCT (term_code, code)) AS subjects
    FROM grade_versions GROUP BY ALL
)
SELECT student_number, school_year, first_year, coalesce(terms, 0) AS terms, coalesce(subjects, 0) AS subjects,
       CASE WHEN terms > 0 THEN 'enrolled' WHEN school_year < last_year THEN 'gap' ELSE 'no_later_record' END AS state
FROM (SELECT *, unnest(generate_series(2022, 2026))::INT AS school_year FROM spans)
LEFT JOIN counts USING (student_number, school_year)
WHERE school_year >= first_year
