-- The grade store after loading each student's newest session.
WITH stored AS (FROM grade_versions), session_rows AS ($newest_sessions)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT * EXCLUDE (session_id), true FROM ($added_versions)
