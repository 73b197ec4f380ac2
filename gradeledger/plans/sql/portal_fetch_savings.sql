-- Planned against full portal calls per day and category.
SELECT timezone('UTC', requested_at)::DATE AS request_date, user_category, count(*) AS requests,
       count(DISTINCT student_number) AS students, count(*) * max(terms) AS full_calls,
       sum(terms_to_fetch)::BIGINT AS planned_calls, (full_calls - planned_calls) / nullif(full_calls, 0) AS saved_share
FROM ($request_categories)
JOIN (SELECT DISTINCT session_id, requested_at, (SELECT count(*) FROM term_calendar) AS terms FROM login_requests)
    USING (session_id)
WHERE user_category <> 'PORTAL_ERROR' GROUP BY request_date, user_category
