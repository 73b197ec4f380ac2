-- The changes of a single load of all staged rows.
WITH loads AS (SELECT date_trunc('month', max(staged_at))::DATE AS load_month FROM staged_grades HAVING count(*) > 0)
FROM ($changes_of_loads)
