-- uses: timed_actions
WITH steps AS (
    SELECT user_id, lag(item_id) OVER in_order AS from_item, item_id AS to_item
    FROM timed_actions
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, item_id)
    QUALIFY from_item <> to_item AND event_time <= lag(event_time) OVER in_order + INTERVAL 30 MINUTE
)
SELECT from_item, to_item, count(*) AS step_count, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS probability
FROM steps
GROUP BY from_item, to_item
