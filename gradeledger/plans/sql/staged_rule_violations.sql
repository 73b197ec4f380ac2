-- Staged rows per session and broken rule.
WITH variants AS (
    SELECT session_id, student_number, term_code, subject_number, count(*) AS variants
    FROM (SELECT DISTINCT * FROM staged_grades) GROUP BY ALL
), broken AS (
    SELECT session_id, student_number, unnest([
        if(equivalent_grade IS NULL, 'null_grade', NULL),
        if(units IS NULL, 'null_units', NULL),
        if(greatest(length(program), length(code), length(descriptive), length(remarks)) > 100, 'text_over_100', NULL),
        if(greatest(length(program), length(code), length(remarks)) > 50, 'text_over_50', NULL),
        if(term_code NOT IN (SELECT term_code FROM term_calendar), 'unknown_term', NULL),
        if(variants > 1, 'key_conflict', NULL)]) AS rule
    FROM staged_grades JOIN variants USING (session_id, student_number, term_code, subject_number)
)
SELECT *, count(*) AS bad_rows FROM broken WHERE rule IS NOT NULL GROUP BY ALL
