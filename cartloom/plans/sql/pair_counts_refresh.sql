-- uses: corated_item_pairs, valid_rating_lines
WITH rated AS (
    SELECT user_id, item_id FROM ratings UNION ALL SELECT user_id, item_id FROM valid_rating_lines
), recounted AS (
    SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS new_count
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT item1, item2, coalesce(pair_count, 0) AS old_count, new_count
FROM recounted
LEFT JOIN corated_item_pairs USING (item1, item2)
WHERE new_count > old_count
