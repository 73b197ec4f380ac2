-- Every tr element with its cells by name and the first cleaning rule that applies to it.
WITH named AS (
    SELECT *, cells[list_position(headers, '#')] AS ordinal, cells[list_position(headers, 'code')] AS code,
           cells[list_position(headers, 'descriptive')] AS descriptive, cells[list_position(headers, 'units')] AS units,
           cells[list_position(headers, 'section')] AS section,
           cells[list_position(headers, 'final_average')] AS final_average,
           cells[list_position(headers, 'equivalent_grade')] AS equivalent_grade,
           cells[list_position(headers, 'remarks')] AS remarks,
           regexp_replace(ordinal, '\.$', '') AS subject_number
    FROM ($page_rows) JOIN ($response_headers) USING (response_id) LEFT JOIN term_calendar USING (term)
)
SELECT *, CASE WHEN NOT is_grade_row THEN 'not_grade_row'
               WHEN term_code IS NULL THEN 'unknown_term'
               WHEN NOT conforming THEN 'bad_header'
               WHEN row_number() OVER alike > 1 THEN 'repeat'
               WHEN final_average = '' THEN 'not_posted'
               WHEN regexp_full_match(subject_number, '\d{1,9}') AND regexp_full_match(units, '\d{1,9}')
                AND regexp_full_match(final_average, '\d{1,9}(\.\d+)?')
                AND regexp_full_match(equivalent_grade, '\d{1,9}(\.\d+)?') THEN 'staged'
               ELSE 'bad_number' END AS fate
FROM named
WINDOW alike AS (PARTITION BY is_grade_row, conforming, session_id, student_number, term, ordinal, code, descriptive,
                              units, section, final_average, equivalent_grade, remarks)
