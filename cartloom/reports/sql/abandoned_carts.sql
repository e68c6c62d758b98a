-- uses: timed_actions
WITH buys AS (SELECT * FROM timed_actions WHERE action_type = 'Buy')
SELECT c.user_id, c.item_id, count(*) AS open_count,
    min(c.event_time) AS first_cart_time, max(c.event_time) AS last_cart_time,
    EXISTS (SELECT 1 FROM buys b WHERE b.user_id = c.user_id AND b.item_id = c.item_id) AS bought_before, price
FROM timed_actions c
ANTI JOIN buys b ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.event_time >= c.event_time
LEFT JOIN shop_items i ON i.item_id = c.item_id
WHERE c.action_type = 'AddtoCart'
GROUP BY c.user_id, c.item_id, price
