-- Semester averages with every attempt counted once.
WITH terms AS (
    SELECT student_number, term_code, max(program) AS program, max(school_year) - min(first_year) + 1 AS year_level,
           max(semester) AS semester, max(school_year) AS school_year, $weighted_grade AS general_weighted_average,
           sum(units)::INT AS total_units, count(*) AS subjects, count(*) FILTER (equivalent_grade > 3) AS failed_subjects
    FROM ($attempts)
    JOIN (SELECT student_number, min(school_year) AS first_year FROM grade_versions GROUP BY ALL) USING (student_number)
    GROUP BY student_number, term_code HAVING sum(units) <> 0
)
SELECT * EXCLUDE (subjects, failed_subjects), $gapless_honors AS academic_honors, subjects, failed_subjects FROM terms
