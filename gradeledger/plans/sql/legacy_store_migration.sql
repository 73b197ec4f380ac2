-- The attempts that only the first-write store holds, as the versioned store would take them.
WITH missing AS (
    SELECT * FROM legacy_grades ANTI JOIN grade_versions USING (student_number, term_code, code)
    QUALIFY row_number() OVER (PARTITION BY student_number, term_code, code
                               ORDER BY equivalent_grade, subject_number) = 1
), first_years AS (
    SELECT student_number, min(school_year) AS first_year
    FROM (FROM legacy_grades UNION ALL BY NAME FROM grade_versions) GROUP BY ALL
), numbered AS (
    SELECT missing.* REPLACE (if(school_year - first_year < 4, school_year - first_year + 1, NULL) AS academic_level),
           coalesce((SELECT max(entry_number) FROM grade_versions v
                     WHERE v.student_number = missing.student_number AND v.code = missing.code), 1) AS entry_number
    FROM missing JOIN first_years USING (student_number)
)
SELECT numbered.*, CASE WHEN equivalent_grade IS NULL THEN 'null_grade'
                        WHEN holder.code IS NOT NULL THEN 'key_taken' ELSE 'migrated' END AS outcome
FROM numbered
LEFT JOIN grade_versions holder USING (student_number, term_code, subject_number, equivalent_grade, entry_number)
