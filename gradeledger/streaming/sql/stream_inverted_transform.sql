-- The tables are derived after every session that added grades, each state as a student of its own, and the
-- first state in which a row appears gives it. Step 0 is the starting store.
WITH grades AS MATERIALIZED (
    SELECT loaded.*, if(session_id IS NULL, 0,
                        dense_rank() OVER (PARTITION BY student_number ORDER BY staged_at, session_id)) AS step
    FROM ($first_write_load) loaded
    LEFT JOIN (SELECT student_number, session_id, min(staged_at) AS staged_at FROM staged_grades GROUP BY ALL)
    USING (student_number, session_id)
), states AS MATERIALIZED (
    SELECT DISTINCT student_number AS student, step, session_id FROM grades
), state_grades AS MATERIALIZED (
    SELECT grades.* REPLACE (states AS student_number)
    FROM grades JOIN states ON student = student_number AND grades.step <= states.step
), first_metrics AS MATERIALIZED (
    FROM (WITH legacy_grades AS (FROM state_grades) FROM ($student_metrics))
    QUALIFY row_number() OVER (PARTITION BY student_number.student, term_code ORDER BY student_number.step) = 1
), metrics AS MATERIALIZED (
    SELECT m.* REPLACE (states AS student_number)
    FROM first_metrics m JOIN states ON states.student = m.student_number.student AND m.student_number.step <= states.step
), first_years AS (
    FROM ($history_of_metrics)
    QUALIFY row_number() OVER (PARTITION BY student_number.student, school_year ORDER BY student_number.step) = 1
)
SELECT m.student_number.student AS student_number, m.term_code, m.year_level, m.general_weighted_average, m.total_units,
       m.academic_honors, m.student_number.session_id AS session_id,
       (SELECT count(*) FROM grades g
        WHERE g.student_number = m.student_number.student AND g.term_code = m.term_code) AS grade_rows,
       y.general_weighted_average AS year_average, y.cumulative_average, y.semester_status,
       len(y.student_stats)::INT AS history_terms, a.last_term
FROM first_metrics m
LEFT JOIN first_years y ON y.student_number.student = m.student_number.student AND y.school_year = m.school_year
LEFT JOIN ($account_upsert) a ON a.student_number = m.student_number.student
