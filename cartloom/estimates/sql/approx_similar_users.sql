WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS shared_items,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM rated a
JOIN rated b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.6
