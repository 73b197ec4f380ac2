-- One version per run of equal grades in each attempt's sessions.
WITH seen AS (
    SELECT student_number, term_code, code, staged_at, session_id, min(equivalent_grade) AS equivalent_grade
    FROM staged_grades WHERE equivalent_grade IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, lag(equivalent_grade) OVER (PARTITION BY student_number, term_code, code ORDER BY staged_at, session_id)
              AS previous_grade
    FROM seen
)
SELECT student_number, term_code, code, (row_number() OVER chain)::INT AS entry_number, equivalent_grade, previous_grade,
       session_id, staged_at AS valid_from, lead(staged_at) OVER chain AS valid_to
FROM compared WHERE equivalent_grade IS DISTINCT FROM previous_grade
WINDOW chain AS (PARTITION BY student_number, term_code, code ORDER BY staged_at, session_id)
