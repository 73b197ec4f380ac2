-- The appended error rows, without their generated id, time and wording.
SELECT * FROM (
    SELECT response_id, student_number,
           CASE WHEN outcome = 'malformed' THEN 'malformed'
                WHEN response_id NOT IN (SELECT response_id FROM ($html_grade_rows)) THEN NULL
                WHEN term_code IS NULL THEN 'unknown_term'
                WHEN NOT conforming THEN 'bad_header' END AS reason
    FROM ($response_envelopes) LEFT JOIN ($response_headers) USING (response_id) LEFT JOIN term_calendar USING (term)
) WHERE reason IS NOT NULL
