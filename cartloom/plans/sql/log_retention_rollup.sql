-- uses: log_events
SELECT user_id, item_id, action_type,
    count(*) FILTER (is_expired) AS expired_count,
    coalesce(sum(preference) FILTER (is_expired), 0)::BIGINT AS expired_preference,
    count(*) FILTER (NOT is_expired) AS kept_count,
    coalesce(sum(preference) FILTER (NOT is_expired), 0)::BIGINT AS kept_preference
FROM (SELECT *, coalesce(event_time::DATE, file_date) < '2024-03-04' AS is_expired FROM log_events)
GROUP BY user_id, item_id, action_type
