-- uses: weighted_ratings, corated_item_pairs
WITH factors AS (
    -- The factor is the same in any unit. Whole tenths add up exactly, in whatever order the rows meet.
    SELECT item_id, count(*) AS n, sum(tenths) / sqrt(nullif(count(*) * sum(tenths * tenths), 0)) AS f
    FROM (SELECT item_id, round(weighted_rating * 10)::HUGEINT AS tenths FROM weighted_ratings)
    GROUP BY item_id
)
SELECT item1, item2, round(a.f * b.f, 9) AS score, pair_count * a.n * b.n AS num_pairs
FROM corated_item_pairs
JOIN factors a ON a.item_id = item1
JOIN factors b ON b.item_id = item2
