-- uses: logged_actions
WITH purchases AS (
    SELECT user_id, event_time AS bought_at, count(*) AS buys
    FROM logged_actions
    WHERE action_type = 'Buy' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), touches AS (
    SELECT * FROM logged_actions WHERE action_type IS DISTINCT FROM 'Buy' AND access_path IS NOT NULL
), credited AS (
    SELECT buys,
        first(access_path ORDER BY event_time, access_path) AS first_path,
        first(access_path ORDER BY event_time DESC, access_path) AS last_path
    FROM purchases p
    LEFT JOIN touches t ON t.user_id = p.user_id AND event_time BETWEEN bought_at - INTERVAL 7 DAY AND bought_at
    GROUP BY p.user_id, bought_at, buys
)
SELECT access_path, sum(as_first)::BIGINT AS first_touch_buys, sum(as_last)::BIGINT AS last_touch_buys
FROM (SELECT first_path, buys, 0 FROM credited UNION ALL SELECT last_path, 0, buys FROM credited)
    credits(access_path, as_first, as_last)
GROUP BY access_path
