-- The calendar terms that each asking student still needs.
WITH students AS (
    SELECT DISTINCT student_number, account.student_number IS NOT NULL AS has_account, coalesce(watermark, 0) AS watermark
    FROM login_requests LEFT JOIN ($watermarks) account USING (student_number)
)
SELECT student_number, term_code, term,
       (row_number() OVER (PARTITION BY student_number ORDER BY term_code DESC))::INT AS fetch_order
FROM students s JOIN term_calendar c ON NOT has_account OR term_code > watermark
WHERE NOT has_account
   OR NOT EXISTS (FROM legacy_grades g WHERE g.student_number = s.student_number AND g.term_code = c.term_code)
