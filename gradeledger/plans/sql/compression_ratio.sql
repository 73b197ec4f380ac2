-- The size of every layer.
SELECT *, bronze_rows / nullif(yearly_rows, 0) AS compression_ratio FROM (
    SELECT count(*) AS bronze_rows, count(DISTINCT student_number) AS students,
           (SELECT count(*) FROM ($silver_history)) AS silver_rows,
           (SELECT coalesce(sum(len(student_stats)), 0)::BIGINT FROM ($silver_history)) AS silver_elements,
           (SELECT count(*) FROM ($semestral_grades)) AS semester_rows,
           (SELECT count(*) FROM ($academic_years)) AS yearly_rows
    FROM grade_versions
)
