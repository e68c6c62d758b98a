-- uses: log_events
SELECT *, row_number() OVER by_revenue AS rank_no, sum(revenue) OVER by_revenue::BIGINT AS cumulative_revenue,
    cumulative_revenue / sum(revenue) OVER () AS cumulative_share
FROM (
    SELECT item_id, sum(quantity::BIGINT * price)::BIGINT AS revenue
    FROM log_events
    JOIN shop_items USING (item_id)
    WHERE action_type = 'Buy' AND quantity > 0 AND price > 0
    GROUP BY item_id
)
WINDOW by_revenue AS (ORDER BY revenue DESC, item_id)
