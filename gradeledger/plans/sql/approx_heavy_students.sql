-- Students with at least one percent of the staged rows.
SELECT student_number, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM staged_grades GROUP BY student_number QUALIFY estimated_rows * 100 >= total_rows
