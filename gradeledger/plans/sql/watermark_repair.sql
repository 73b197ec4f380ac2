-- Every account, with its last term moved to just below the first term that it lost.
WITH resets AS (
    SELECT *, coalesce((SELECT max(term_code) FROM term_calendar WHERE term_code < first_lost), 0) AS lowered
    FROM (SELECT student_number, watermark, count(*) AS lost_terms, min(term_code) AS first_lost
          FROM ($term_backfill_plan) GROUP BY ALL)
), reopened AS (
    SELECT student_number, list(term_code ORDER BY term_code) AS reopened_terms
    FROM resets JOIN term_calendar ON term_code > lowered AND term_code <= watermark
    ANTI JOIN legacy_grades USING (student_number, term_code) GROUP BY ALL
)
SELECT student_number, program, a.last_term AS old_last_term, coalesce(lowered::VARCHAR, a.last_term) AS last_term,
       if(lowered IS NULL, 'kept', 'reset') AS action, coalesce(lost_terms, 0) AS lost_terms,
       coalesce(reopened_terms, []) AS reopened_terms
FROM student_accounts a LEFT JOIN resets USING (student_number) LEFT JOIN reopened USING (student_number)
