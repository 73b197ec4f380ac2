-- The silver table merged with its rebuild over the loaded store.
WITH loaded AS ($bronze_load), target AS ($silver_history),
source AS (WITH grade_versions AS (FROM loaded) FROM ($silver_history))
SELECT target.* REPLACE (coalesce(source.student_stats, target.student_stats) AS student_stats),
       if(to_json(source.student_stats) <> to_json(target.student_stats), 'updated', 'kept') AS action
FROM target LEFT JOIN source USING (student_number, year_level, semester)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN target USING (student_number, year_level, semester)
