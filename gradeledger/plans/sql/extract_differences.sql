-- Each session's subjects against those of the student's previous session.
WITH sessions AS (
    SELECT *, row_number() OVER timeline AS place, lag(session_id) OVER timeline AS previous_session_id
    FROM (SELECT DISTINCT student_number, staged_at, session_id FROM staged_grades)
    WINDOW timeline AS (PARTITION BY student_number ORDER BY staged_at, session_id)
), subjects AS (
    SELECT student_number, place, term_code, code, min(equivalent_grade) AS grade, min(subject_number) AS ordinal
    FROM staged_grades JOIN sessions USING (student_number, staged_at, session_id) GROUP BY ALL
)
SELECT student_number, session_id, staged_at, previous_session_id,
       count(*) FILTER (old.ordinal IS NULL) AS added, count(*) FILTER (new.ordinal IS NULL) AS missing,
       count(old.ordinal + new.ordinal) FILTER (old.grade IS DISTINCT FROM new.grade) AS regraded,
       count(*) FILTER (old.ordinal <> new.ordinal) AS renumbered
FROM subjects new
FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM subjects) old USING (student_number, place, term_code, code)
JOIN sessions USING (student_number, place)
WHERE previous_session_id IS NOT NULL
GROUP BY ALL
