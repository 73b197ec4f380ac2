-- Results per subject code and term.
WITH attempts AS ($attempts), titles AS (
    SELECT code, term_code, first(descriptive ORDER BY uses DESC, descriptive) AS title
    FROM (SELECT code, term_code, descriptive, count(descriptive) AS uses FROM attempts GROUP BY ALL) GROUP BY ALL
), chains AS (
    SELECT student_number, term_code, code, count(DISTINCT equivalent_grade) AS grades FROM grade_versions GROUP BY ALL
)
SELECT code, term_code, title AS descriptive, count(*) AS attempts, count(*) FILTER (equivalent_grade > 3) AS failed,
       avg(equivalent_grade) AS mean_grade, median(equivalent_grade) AS median_grade, count(*) FILTER (grades > 1) AS regraded
FROM attempts JOIN titles USING (code, term_code) JOIN chains USING (student_number, term_code, code)
GROUP BY ALL
