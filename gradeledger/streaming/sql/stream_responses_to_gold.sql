-- Semester averages over each attempt's grade from its newest portal session.
WITH counted AS (
    FROM ($staged_responses)
    QUALIFY row_number() OVER (PARTITION BY student_number, term_code, code
                               ORDER BY staged_at DESC, session_id DESC, equivalent_grade, units DESC) = 1
), terms AS (
    SELECT student_number, term_code, count(*) AS subjects, sum(units)::INT AS total_units,
           $weighted_grade AS general_weighted_average
    FROM counted GROUP BY ALL HAVING sum(units) <> 0
)
SELECT *, $gapless_honors AS academic_honors FROM terms
