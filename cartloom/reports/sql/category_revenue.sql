-- uses: log_events
SELECT *, sum(revenue) OVER (PARTITION BY category ORDER BY sale_date)::BIGINT AS running_revenue
FROM (
    SELECT category, event_time::DATE AS sale_date, count(*) AS sale_count,
        sum(quantity)::BIGINT AS units, sum(quantity::BIGINT * price)::BIGINT AS revenue
    FROM log_events
    JOIN shop_items USING (item_id)
    WHERE action_type = 'Buy' AND event_time IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
