-- The grade store after loading every session in turn. Each step carries a student's whole store along, with
-- one empty row that keeps the recursion going while that store is empty.
WITH RECURSIVE backlog AS (
    SELECT *, dense_rank() OVER (PARTITION BY student_number ORDER BY staged_at, session_id) AS step FROM staged_grades
), lengths AS (
    SELECT student_number, max(step) AS steps FROM backlog GROUP BY ALL
), replay AS (
    SELECT *, NULL::BIGINT AS session_id, 0 AS done
    FROM (FROM grade_versions UNION ALL BY NAME SELECT student_number FROM lengths)
    UNION ALL (
        WITH stored AS (SELECT replay.* FROM replay JOIN lengths USING (student_number) WHERE done < steps),
        due AS (SELECT DISTINCT student_number, done + 1 AS step FROM stored),
        session_rows AS (FROM backlog SEMI JOIN due USING (student_number, step))
        SELECT * REPLACE (done + 1 AS done) FROM stored
        UNION ALL
        SELECT added.*, step FROM ($added_versions) added JOIN due USING (student_number)
    )
)
SELECT replay.* EXCLUDE (done) FROM replay LEFT JOIN lengths USING (student_number)
WHERE done = coalesce(steps, 0) AND code IS NOT NULL
