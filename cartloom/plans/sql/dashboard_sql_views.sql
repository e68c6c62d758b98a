-- uses: log_events, event_recommendations
WITH facts AS (
    SELECT item_id, 'item' AS kind FROM shop_items
    UNION ALL BY NAME SELECT item_id, 'event' AS kind, action_type, user_id FROM log_events
    UNION ALL BY NAME SELECT item_id, 'rating' AS kind, rating FROM ratings WHERE rating BETWEEN 1 AND 5
    UNION ALL BY NAME SELECT item1 AS item_id, 'first choice' AS kind FROM event_recommendations
)
SELECT category,
    count(*) FILTER (kind = 'item') AS item_count,
    count(*) FILTER (kind = 'event') AS event_count,
    count(*) FILTER (action_type = 'Buy') AS buy_count,
    count(*) FILTER (action_type = 'Buy' AND user_id IN (SELECT user_id FROM shop_users)) AS member_buy_count,
    avg(rating) AS mean_rating,
    count(*) FILTER (kind = 'first choice') AS first_choice_count
FROM facts
JOIN shop_items USING (item_id)
GROUP BY category
