-- uses: log_events
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_buy_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY buy_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT user_id, max(event_time)::DATE AS last_buy_date, count(*) AS buy_count,
        coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS spend
    FROM log_events
    LEFT JOIN shop_items USING (item_id)
    WHERE action_type = 'Buy' AND event_time IS NOT NULL
    GROUP BY user_id
)
