-- Rows and students of every table of a new warehouse.
SELECT table_name, count(student_number) AS row_count, count(DISTINCT student_number) AS student_count
FROM (
    SELECT 'grade_versions' AS table_name, student_number FROM grade_versions
    UNION ALL SELECT 'legacy_grades', student_number FROM legacy_grades
    UNION ALL SELECT 'student_accounts', student_number FROM student_accounts
    UNION ALL SELECT 'session_logs', student_number FROM session_logs
    UNION ALL SELECT 'error_logs', student_number FROM error_logs
    UNION ALL SELECT 'silver_history', student_number FROM ($silver_history)
    UNION ALL SELECT 'semestral_grades', student_number FROM ($semestral_grades)
    UNION ALL SELECT 'academic_years', student_number FROM ($academic_years)
    UNION ALL SELECT 'student_metrics', student_number FROM ($student_metrics)
    UNION ALL SELECT 'student_history', student_number FROM ($student_history)
    UNION ALL SELECT unnest(['grade_versions', 'legacy_grades', 'student_accounts', 'session_logs', 'error_logs',
                             'silver_history', 'semestral_grades', 'academic_years', 'student_metrics',
                             'student_history', 'staging']), NULL
) GROUP BY ALL
