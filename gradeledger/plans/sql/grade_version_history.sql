-- Every version in the order of its attempt's chain.
SELECT student_number, term_code, code, subject_number, entry_number, equivalent_grade,
       (row_number() OVER chain)::INT AS chain_position, lag(equivalent_grade) OVER chain AS previous_grade,
       CASE WHEN previous_grade IS NULL THEN 'first' WHEN equivalent_grade = previous_grade THEN 'same'
            WHEN equivalent_grade < previous_grade THEN 'improved' ELSE 'worsened' END AS change,
       entry_number = max(entry_number) OVER (PARTITION BY student_number, code) AS is_current
FROM grade_versions
WINDOW chain AS (PARTITION BY student_number, term_code, code
                 ORDER BY entry_number, equivalent_grade DESC, subject_number DESC)
