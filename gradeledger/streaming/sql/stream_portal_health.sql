-- The session log by UTC hour.
SELECT to_timestamp(epoch_us(logged_at) // 3600000000 * 3600) AS hour_start, count(*) AS sessions,
       count(*) FILTER (user_category = 'PORTAL_ERROR') AS failures, count(*) FILTER (user_category = 'CACHED_USER') AS cached,
       count(*) FILTER (latency > 10) AS slow, avg(latency) AS mean_latency_sec, max(latency) AS max_latency_sec
FROM (SELECT *, if(user_category IN ('PORTAL_ERROR', 'CACHED_USER'), NULL, portal_latency_sec) AS latency FROM session_logs)
GROUP BY ALL
