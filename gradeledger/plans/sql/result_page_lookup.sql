-- Both designs' pages of the ten students who logged in last.
WITH latest AS (
    SELECT student_number FROM login_requests WHERE connect_error IS NULL
    GROUP BY student_number ORDER BY max(requested_at) DESC, student_number LIMIT 10
)
SELECT * FROM (
    SELECT student_number, 'versioned' AS design, semesters, subjects FROM ($student_report_export)
    UNION ALL
    SELECT student_number, 'insert_only', semesters, subjects FROM ($legacy_report_export)
) SEMI JOIN latest USING (student_number)
