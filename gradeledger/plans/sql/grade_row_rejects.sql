-- The cells of posted grades that are no numbers.
SELECT * FROM (
    SELECT session_id, student_number, term_code, ordinal, code,
           unnest(['subject_number', 'units', 'final_average', 'equivalent_grade']) AS column_name,
           unnest([subject_number, units, final_average, equivalent_grade]) AS raw_value
    FROM ($row_fates) WHERE fate = 'bad_number'
)
WHERE NOT regexp_full_match(raw_value, if(column_name IN ('subject_number', 'units'), '\d{1,9}', '\d{1,9}(\.\d+)?'))
