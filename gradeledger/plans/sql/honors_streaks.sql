-- Runs of consecutive calendar terms with honors.
WITH listed AS (
    SELECT *, lag(term_code) OVER (PARTITION BY student_number ORDER BY term_code) AS listed_before
    FROM ($semestral_grades)
    JOIN (SELECT term_code, lag(term_code) OVER (ORDER BY term_code) AS term_before FROM term_calendar) USING (term_code)
    WHERE academic_honors <> 'None'
), runs AS (
    SELECT *, count(*) FILTER ((listed_before = term_before) IS NOT TRUE)
              OVER (PARTITION BY student_number ORDER BY term_code) AS run
    FROM listed
)
SELECT student_number, min(term_code) AS first_term, max(term_code) AS last_term, count(*) AS terms,
       count(*) FILTER (academic_honors = 'President''s lister') AS presidents_terms
FROM runs GROUP BY student_number, run
