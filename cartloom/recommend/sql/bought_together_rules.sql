-- uses: baskets
WITH supported AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS support FROM baskets)
SELECT a.item_id, b.item_id AS also_item_id, count(*) AS both_count, count(*) / a.support AS confidence,
    count(*) / a.support / (b.support / (SELECT count(DISTINCT user_id) FROM baskets)) AS lift
FROM supported a
JOIN supported b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.support, b.support
HAVING count(*) >= 3
