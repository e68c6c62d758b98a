-- uses: log_events
WITH placed AS (
    SELECT user_id, preference, CASE WHEN action_type = 'search' THEN 'ItemSearch' ELSE action_type END AS action,
        CASE
            WHEN item_id IS NOT NULL THEN category
            WHEN search_term IN (SELECT category FROM shop_items) THEN search_term
        END AS category
    FROM log_events LEFT JOIN shop_items USING (item_id)
)
SELECT user_id, category,
    round(sum(preference * CASE action
        WHEN 'Buy' THEN 1.0 WHEN 'AddtoCart' THEN 0.8 WHEN 'ItemSearch' THEN 0.6 ELSE 0.2
    END), 2)::DOUBLE AS interest,
    count(*) AS event_count, count(*) FILTER (action = 'ItemSearch') AS search_count
FROM placed
WHERE category IS NOT NULL
GROUP BY user_id, category
