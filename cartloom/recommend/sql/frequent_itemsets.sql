-- uses: baskets
WITH RECURSIVE subsets(user_id, item_ids) AS (
    SELECT user_id, [item_id] FROM baskets
    UNION ALL
    SELECT user_id, list_append(item_ids, item_id)
    FROM subsets JOIN baskets USING (user_id)
    WHERE len(item_ids) < 4 AND item_id > item_ids[-1]
)
SELECT item_ids, len(item_ids)::INTEGER AS set_size, count(*) AS basket_count
FROM subsets
WHERE len(item_ids) >= 2
GROUP BY item_ids
HAVING count(*) >= 3
