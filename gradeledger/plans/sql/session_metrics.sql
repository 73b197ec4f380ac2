-- The session log by UTC day, category and status.
SELECT timezone('UTC', logged_at)::DATE AS log_date, user_category, status, count(*) AS sessions,
       count(DISTINCT student_number) AS students, coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
       avg(portal_latency_sec) AS mean_latency_sec, max(portal_latency_sec) AS max_latency_sec,
       avg(total_session_sec) AS mean_session_sec,
       list(total_session_sec ORDER BY total_session_sec)[(95 * count(total_session_sec) + 99) // 100] AS p95_session_sec
FROM session_logs GROUP BY ALL
