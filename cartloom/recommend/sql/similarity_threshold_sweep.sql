-- uses: log_events, item_similarity
WITH settings AS (
    SELECT min_score_pct, unnest([10, 100, 1000, 10000]) AS min_pairs FROM unnest([80, 90, 96, 99]) s(min_score_pct)
), passing AS (
    SELECT min_score_pct, min_pairs, item1 AS item_id, count(*) AS pairs
    FROM settings
    JOIN item_similarity ON score > min_score_pct / 100 AND num_pairs > min_pairs
    GROUP BY ALL
)
SELECT min_score_pct, min_pairs, coalesce(sum(pairs), 0)::BIGINT AS pair_count, count(item_id) AS item_count,
    coalesce(sum(visits), 0)::BIGINT AS event_count
FROM settings
LEFT JOIN passing USING (min_score_pct, min_pairs)
LEFT JOIN (SELECT item_id, count(*) AS visits FROM log_events GROUP BY item_id) USING (item_id)
GROUP BY ALL
