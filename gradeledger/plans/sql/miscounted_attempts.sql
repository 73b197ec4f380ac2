-- Attempts whose number of current versions is not one.
WITH latest AS ($latest_grade_versions)
SELECT student_number, term_code, code, if(found IS NULL, 'hidden', 'double_counted') AS problem,
       coalesce(found, 0) AS current_rows, equivalent_grade, units, if(found IS NULL, newest_term, NULL) AS hidden_by_term
FROM ($attempts)
LEFT JOIN (SELECT student_number, term_code, code, count(*) AS found FROM latest GROUP BY ALL)
    USING (student_number, term_code, code)
JOIN (SELECT student_number, code, max(term_code) AS newest_term FROM latest GROUP BY ALL) USING (student_number, code)
WHERE found IS DISTINCT FROM 1
