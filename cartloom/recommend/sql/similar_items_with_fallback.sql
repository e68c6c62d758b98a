-- uses: symmetric_similar_items, action_interest
WITH own AS (
    SELECT item_id, similar_item_id, rank_no AS place FROM symmetric_similar_items
    WHERE item_id IN (SELECT item_id FROM shop_items) AND similar_item_id IN (SELECT item_id FROM shop_items)
), popular AS (
    SELECT category, item_id AS similar_item_id, sum(interest) AS popularity
    FROM action_interest JOIN shop_items USING (item_id)
    GROUP BY ALL
), fillers AS (
    SELECT * FROM shop_items JOIN popular USING (category) WHERE item_id <> similar_item_id
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY place, popularity DESC, similar_item_id)::INTEGER AS rank_no,
    similar_item_id, CASE WHEN place IS NULL THEN 'category' ELSE 'similarity' END AS basis
FROM own
FULL JOIN fillers USING (item_id, similar_item_id)
QUALIFY rank_no <= 4
