-- Each error with the first-ending session of its student that spans it.
SELECT e.log_id AS error_log_id, e.student_number, first(s.log_id ORDER BY s.logged_at, s.log_id) AS session_log_id,
       first(user_category ORDER BY s.logged_at, s.log_id) AS user_category,
       first(status ORDER BY s.logged_at, s.log_id) AS status, count(s.log_id) AS candidates
FROM error_logs e LEFT JOIN session_logs s
  ON e.student_number = s.student_number AND e.logged_at <= s.logged_at
 AND epoch_us(s.logged_at) - epoch_us(e.logged_at) <= 1000 * round(1000 * greatest(coalesce(total_session_sec, 0), 0))
GROUP BY ALL
