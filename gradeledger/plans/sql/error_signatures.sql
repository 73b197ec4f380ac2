-- The error log by normalised first line.
SELECT trim(regexp_replace(regexp_replace(
           translate(split_part(coalesce(error, ''), chr(10), 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), '[[:space:]]+', ' ', 'g'), ' ') AS signature,
       count(*) AS errors, count(DISTINCT student_number) AS students, min(logged_at) AS first_seen,
       max(logged_at) AS last_seen, first(log_id ORDER BY logged_at, log_id) AS example_log_id
FROM error_logs GROUP BY ALL
