-- uses: timed_actions
WITH first_views AS (
    SELECT user_id, item_id, min(event_time) AS viewed_at FROM timed_actions WHERE action_type = 'View' GROUP BY ALL
), first_carts AS (
    SELECT user_id, item_id, min(event_time) AS carted_at
    FROM timed_actions JOIN first_views USING (user_id, item_id)
    WHERE action_type = 'AddtoCart' AND event_time >= viewed_at
    GROUP BY ALL
), first_buys AS (
    SELECT user_id, item_id, min(event_time) AS bought_at
    FROM timed_actions JOIN first_carts USING (user_id, item_id)
    WHERE action_type = 'Buy' AND event_time >= carted_at
    GROUP BY ALL
)
SELECT category, count(*) AS viewed, count(carted_at) AS carted, count(bought_at) AS bought,
    carted / viewed AS cart_rate, bought / nullif(carted, 0) AS buy_rate
FROM first_views
LEFT JOIN first_carts USING (user_id, item_id)
LEFT JOIN first_buys USING (user_id, item_id)
LEFT JOIN shop_items USING (item_id)
GROUP BY category
