-- uses: log_events, valid_item_records
WITH sales AS (
    SELECT e.item_id, quantity::BIGINT AS quantity, i.price AS catalog_price, coalesce((
        SELECT [r.price] FROM valid_item_records r
        WHERE r.item_id = e.item_id AND r.file_date <= e.event_time::DATE
        ORDER BY r.file_date DESC, r.record_id DESC LIMIT 1
    ), [i.price])[1] AS day_price
    FROM log_events e
    LEFT JOIN shop_items i ON i.item_id = e.item_id
    WHERE action_type = 'Buy' AND e.item_id IS NOT NULL AND quantity IS NOT NULL AND event_time IS NOT NULL
)
SELECT item_id, sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity) FILTER (day_price IS NULL), 0)::BIGINT AS unpriced_units,
    coalesce(sum(quantity * day_price), 0)::BIGINT AS revenue,
    sum(quantity * catalog_price)::BIGINT AS catalog_revenue
FROM sales
GROUP BY item_id
