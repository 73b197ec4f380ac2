-- The semester results that differ from their last earlier ones, for the `loads` (load_month). Each load's store
-- is averaged as that of students of their own.
WITH stores AS MATERIALIZED (
    SELECT replayed.* EXCLUDE (session_id) REPLACE ({'month': load_month, 'student': student_number} AS student_number)
    FROM ($bronze_replay_sessions) replayed
    LEFT JOIN (SELECT student_number, session_id, date_trunc('month', min(staged_at))::DATE AS added_in
               FROM staged_grades GROUP BY ALL) USING (student_number, session_id)
    JOIN (FROM loads UNION ALL SELECT DATE '0001-01-01') ON added_in IS NULL OR added_in <= load_month
), silver AS MATERIALIZED (
    SELECT built.* REPLACE ({'month': load_month, 'student': built.student_number.student} AS student_number)
    FROM (WITH grade_versions AS (FROM stores) FROM ($silver_history)) built
    JOIN (FROM loads UNION ALL SELECT DATE '0001-01-01') ON built.student_number.month <= load_month
    QUALIFY row_number() OVER (PARTITION BY load_month, built.student_number.student, year_level, semester
                               ORDER BY built.student_number.month DESC) = 1
), results AS (
    SELECT student_number.month AS load_month, student_number.student AS student, term_code, general_weighted_average,
           total_units, academic_honors, lag(general_weighted_average) OVER term AS old_average,
           lag(academic_honors) OVER term AS old_honors
    FROM (WITH grade_versions AS (FROM stores), counted AS ($subjects_of_silver) FROM ($semesters_of_counted))
    WINDOW term AS (PARTITION BY student_number.student, term_code ORDER BY student_number.month)
)
SELECT load_month, student AS student_number, term_code, if(old_average IS NULL, 'inserted', 'updated') AS action,
       general_weighted_average, total_units, academic_honors, old_average, old_honors
FROM results SEMI JOIN loads USING (load_month) WHERE general_weighted_average IS DISTINCT FROM old_average
