-- uses: log_events
SELECT start_hour, end_hour, count(user_id) AS event_count, count(*) FILTER (action_type = 'Buy') AS buy_count,
    count(DISTINCT user_id) AS user_count, count(user_id) / nullif(sum(count(user_id)) OVER (), 0) AS event_share
FROM (VALUES (0, 4), (4, 6), (6, 9), (9, 11), (11, 14), (14, 16), (16, 18), (18, 21), (21, 24)) b(start_hour, end_hour)
LEFT JOIN log_events ON local_hour >= start_hour AND local_hour < end_hour
GROUP BY start_hour, end_hour
