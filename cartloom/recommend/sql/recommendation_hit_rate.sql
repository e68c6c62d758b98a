-- uses: event_interest
WITH visited AS (
    SELECT user_id, item_id, sum(interest)::DOUBLE AS w FROM event_interest WHERE event_time < '2024-03-18' GROUP BY ALL
), factors AS (
    SELECT item_id, count(*) AS n, sum(w) / sqrt(nullif(count(*) * sum(w * w), 0)) AS f FROM visited GROUP BY item_id
), rated AS (
    SELECT * FROM ratings JOIN factors USING (item_id) WHERE rated_on < '2024-03-18'
), scored AS (
    SELECT a.item_id, b.item_id AS partner, round(a.f * b.f, 9) AS score, sum(a.n * b.n) AS num_pairs
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL
), best AS (
    SELECT * FROM scored WHERE score > 0.96 AND num_pairs > 1000
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, num_pairs DESC, partner) <= 4
), offered AS (
    SELECT user_id, partner FROM visited JOIN best USING (item_id) EXCEPT SELECT user_id, item_id FROM visited
), followed AS (
    SELECT * FROM offered INTERSECT SELECT user_id, item_id FROM event_interest WHERE event_time >= '2024-03-18'
)
SELECT count(*) AS offers, count(DISTINCT o.user_id) AS users_offered,
    count(f.user_id) AS hits, count(DISTINCT f.user_id) AS users_hit
FROM offered o
LEFT JOIN followed f ON f.user_id = o.user_id AND f.partner = o.partner
