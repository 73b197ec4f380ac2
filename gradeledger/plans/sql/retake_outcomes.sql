-- Subjects that a student attempted in several terms.
SELECT student_number, code, count(*) AS attempts, min(term_code) AS first_term, max(term_code) AS last_term,
       arg_min(equivalent_grade, term_code) AS first_grade, arg_max(equivalent_grade, term_code) AS last_grade,
       min(equivalent_grade) AS best_grade, min(term_code) FILTER (equivalent_grade <= 3) AS passed_term
FROM ($attempts) GROUP BY ALL HAVING count(*) > 1
