-- Runs of ten-minute slots in which at least half of the portal calls failed.
WITH calls AS (
    SELECT epoch_us(logged_at) // 600000000 AS slot, user_category = 'PORTAL_ERROR' AS failed, student_number
    FROM session_logs WHERE user_category <> 'CACHED_USER'
), down AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS run FROM calls GROUP BY slot HAVING avg(failed::INT) >= 0.5
)
SELECT to_timestamp(min(slot) * 600) AS outage_start, to_timestamp((max(slot) + 1) * 600) AS outage_end,
       count(*) AS sessions, count(*) FILTER (failed) AS failures,
       count(DISTINCT student_number) FILTER (failed) AS students_hit
FROM calls JOIN down USING (slot) GROUP BY run
