-- The semester table `target` after merging `source` into it.
SELECT target.* REPLACE (source.general_weighted_average AS general_weighted_average, source.total_units AS total_units,
                         source.academic_honors AS academic_honors, source.remarks AS remarks),
       'updated' AS action
FROM target JOIN source USING (student_number, term_code)
WHERE source.general_weighted_average <> target.general_weighted_average
UNION ALL
SELECT target.*, 'kept' FROM target LEFT JOIN source USING (student_number, term_code)
WHERE (source.general_weighted_average <> target.general_weighted_average) IS NOT TRUE
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN target USING (student_number, term_code)
