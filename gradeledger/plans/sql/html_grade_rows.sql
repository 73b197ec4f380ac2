-- The table rows that have the shape of a grade.
SELECT * EXCLUDE (is_grade_row) FROM ($page_rows) WHERE is_grade_row
