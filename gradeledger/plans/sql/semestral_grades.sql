-- Semester averages over reported current versions.
WITH counted AS (FROM ($latest_grade_versions) WHERE school_year BETWEEN 2022 AND 2026 AND academic_level IS NOT NULL)
FROM ($semesters_of_counted)
