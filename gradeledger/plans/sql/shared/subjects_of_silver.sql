-- The current subjects of `silver`, each from its own semester.
SELECT student_number, program, subject.*
FROM (SELECT *, unnest(student_stats) AS subject FROM silver) history
WHERE subject.year_level = history.year_level AND subject.semester = history.semester
QUALIFY subject.entry_number = max(subject.entry_number) OVER (PARTITION BY student_number, subject.code)
