-- uses: star_ratings
WITH earlier AS (
    SELECT *, sqrt(sum(r * r) OVER (PARTITION BY item_id)) AS norm
    FROM (SELECT user_id, item_id, avg(rating) AS r FROM star_ratings WHERE rated_on < '2024-02-01' GROUP BY ALL)
), later AS (
    SELECT user_id, item_id, avg(rating) AS actual FROM star_ratings WHERE rated_on >= '2024-02-01' GROUP BY ALL
), sims AS (
    SELECT a.item_id, b.item_id AS neighbor, sum(a.r * b.r) / max(a.norm * b.norm) AS sim
    FROM earlier a
    JOIN earlier b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL
)
SELECT l.user_id, l.item_id, actual, sum(sim * r) / sum(sim) AS predicted, count(sim) AS neighbor_count
FROM later l
LEFT JOIN earlier e ON e.user_id = l.user_id
LEFT JOIN sims s ON s.item_id = l.item_id AND s.neighbor = e.item_id
GROUP BY ALL
