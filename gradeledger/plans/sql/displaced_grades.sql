-- Accepted rows whose attempt the loaded store lacks, with the least code stored at their place and grade.
WITH loaded AS ($bronze_load), lost AS (
    FROM ($newest_sessions) ANTI JOIN loaded USING (student_number, term_code, code)
    WHERE equivalent_grade IS NOT NULL
      AND greatest(length(program), length(code), length(descriptive), length(remarks)) <= 100
)
SELECT student_number, term_code, subject_number, equivalent_grade, lost.code, session_id,
       min(loaded.code) AS displaced_by
FROM lost LEFT JOIN loaded USING (student_number, term_code, subject_number, equivalent_grade)
GROUP BY ALL
