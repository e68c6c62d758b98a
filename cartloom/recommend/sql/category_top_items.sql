-- uses: action_interest
SELECT category, row_number() OVER (PARTITION BY category ORDER BY sum(interest) DESC, item_id)::INTEGER AS rank_no,
    item_id, sum(interest)::DOUBLE AS popularity, count(DISTINCT user_id) AS user_count
FROM action_interest
JOIN shop_items USING (item_id)
WHERE category IS NOT NULL
GROUP BY category, item_id
QUALIFY rank_no <= 4
