-- Unstored terms behind a watermark that show a sign of loss.
SELECT * FROM (
    SELECT student_number, term_code, term, watermark,
           (SELECT count(DISTINCT code) FROM staged_grades s
            WHERE s.student_number = w.student_number AND s.term_code = c.term_code) AS staged_subjects
    FROM ($watermarks) w JOIN term_calendar c ON term_code <= watermark
) hole ANTI JOIN legacy_grades USING (student_number, term_code)
WHERE staged_subjects > 0
   OR EXISTS (FROM legacy_grades g WHERE g.student_number = hole.student_number AND g.term_code < hole.term_code)
