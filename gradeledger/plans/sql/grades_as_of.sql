-- Each attempt's newest grade staged before December 2026, else its stored one.
WITH extracted AS (
    SELECT student_number, term_code, code, equivalent_grade, session_id, staged_at FROM staged_grades
    WHERE equivalent_grade IS NOT NULL AND staged_at < TIMESTAMPTZ '2026-12-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY student_number, term_code, code
                               ORDER BY staged_at DESC, session_id DESC, equivalent_grade) = 1
)
FROM extracted
UNION ALL
SELECT student_number, term_code, code, equivalent_grade, NULL, NULL
FROM ($attempts) ANTI JOIN extracted USING (student_number, term_code, code)
