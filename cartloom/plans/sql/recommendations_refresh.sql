-- uses: event_interest, corated_item_pairs, partner_lists
WITH old_factors AS (
    SELECT item_id, count(*) AS n, sum(w) / sqrt(nullif(count(*) * sum(w * w), 0)) AS f
    FROM (
        SELECT user_id, item_id, sum(interest)::DOUBLE AS w
        FROM event_interest WHERE file_date < '2024-03-25' GROUP BY ALL
    )
    GROUP BY item_id
), old_scores AS (
    SELECT item1, item2, round(a.f * b.f, 9) AS score, pair_count * a.n * b.n AS num_pairs
    FROM corated_item_pairs
    JOIN old_factors a ON a.item_id = item1
    JOIN old_factors b ON b.item_id = item2
), old_lists AS (
    SELECT item1 AS item_id, list(item2 ORDER BY score DESC, num_pairs DESC, item2)[:4] AS former
    FROM old_scores
    WHERE score > 0.96 AND num_pairs > 1000
    GROUP BY item1
)
SELECT item_id, coalesce(former, []) AS old_partners, coalesce(partners, []) AS new_partners,
    CASE WHEN former IS NULL THEN 'added' WHEN partners IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM old_lists
FULL JOIN partner_lists USING (item_id)
WHERE former IS DISTINCT FROM partners
