-- The versions at the highest entry number of their student and code.
SELECT *, count(*) OVER (PARTITION BY student_number, code, entry_number) AS tied_rows
FROM grade_versions
QUALIFY entry_number = max(entry_number) OVER (PARTITION BY student_number, code)
