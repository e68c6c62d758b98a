-- uses: log_events
WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS paused
    FROM log_events
    WHERE event_time IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM marked
)
SELECT user_id, session_no::INTEGER AS session_no, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(DISTINCT item_id) AS item_count, count(*) FILTER (action_type = 'Buy') AS buy_count
FROM numbered
GROUP BY ALL
