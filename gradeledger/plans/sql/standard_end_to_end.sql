-- The served semester rows after replaying all portal sessions and merging once.
WITH sessions AS MATERIALIZED ($staged_responses),
replayed AS MATERIALIZED (WITH staged_grades AS (FROM sessions) FROM ($bronze_replay_sessions)),
target AS ($semestral_grades),
source AS (WITH grade_versions AS (FROM replayed) FROM ($semestral_grades))
SELECT student_number, term_code, year_level, semester, general_weighted_average, academic_honors
FROM ($merged_semesters) WHERE student_number IN (SELECT student_number FROM portal_responses)
