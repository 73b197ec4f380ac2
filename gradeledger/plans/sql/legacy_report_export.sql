-- The insert-only design's result page of every student who reached the portal.
SELECT student_number, coalesce(semesters, []) AS semesters, coalesce(subjects, []) AS subjects
FROM (SELECT DISTINCT student_number FROM login_requests WHERE connect_error IS NULL)
LEFT JOIN (
    SELECT student_number,
           list(struct_pack(year_level, semester, general_weighted_average, academic_honors) ORDER BY term_code) AS semesters
    FROM ($student_metrics) GROUP BY ALL
) USING (student_number)
LEFT JOIN (
    SELECT student_number, list(struct_pack(descriptive, equivalent_grade, units, remarks, academic_level, semester)
                                ORDER BY term_code, subject_number) AS subjects
    FROM legacy_grades GROUP BY ALL
) USING (student_number)
