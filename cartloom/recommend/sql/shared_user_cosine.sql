-- uses: action_interest
WITH cells AS (
    SELECT *, sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS norm
    FROM (SELECT user_id, item_id, sum(interest)::DOUBLE AS w FROM action_interest GROUP BY ALL)
    WHERE user_id IS NOT NULL
), neighbors AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
        round(sum(a.w * b.w) / max(a.norm * b.norm), 9) AS score, count(*) AS shared_users
    FROM cells a
    JOIN cells b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    WHERE a.norm > 0 AND b.norm > 0
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, similar_item_id)::INTEGER AS rank_no,
    similar_item_id, score, shared_users
FROM neighbors
QUALIFY rank_no <= 4
