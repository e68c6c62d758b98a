-- uses: event_interest, event_recommendations
WITH dormant AS (
    SELECT user_id FROM shop_users
    EXCEPT SELECT user_id FROM event_interest WHERE event_time >= '2024-03-04'
    EXCEPT SELECT user_id FROM ratings WHERE rated_on >= '2024-03-04'
), kept_users AS (
    SELECT * FROM shop_users ANTI JOIN dormant USING (user_id)
), kept_ratings AS (
    SELECT * FROM ratings ANTI JOIN dormant USING (user_id)
), kept_events AS (
    SELECT * FROM event_interest ANTI JOIN dormant USING (user_id)
), factors AS (
    SELECT item_id, count(*) AS n, sum(w) / sqrt(nullif(count(*) * sum(w * w), 0)) AS f
    FROM (SELECT user_id, item_id, sum(interest)::DOUBLE AS w FROM kept_events GROUP BY ALL)
    GROUP BY item_id
), rated AS (
    SELECT * FROM kept_ratings JOIN factors USING (item_id)
), with_partner AS (
    SELECT a.item_id
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id < b.item_id
    WHERE round(a.f * b.f, 9) > 0.96
    GROUP BY a.item_id, b.item_id
    HAVING sum(a.n * b.n) > 1000
)
SELECT 'usersData' AS table_name, (SELECT count(*) FROM shop_users) AS rows_before, count(*) AS rows_after,
    count(DISTINCT user_id) AS users_after
FROM kept_users
UNION ALL SELECT 'itemsData', count(*), count(*), NULL FROM shop_items
UNION ALL SELECT 'ratingData', (SELECT count(*) FROM ratings), count(*), count(DISTINCT user_id) FROM kept_ratings
UNION ALL SELECT 'logsData', (SELECT count(*) FROM event_interest), count(*), count(DISTINCT user_id) FROM kept_events
UNION ALL SELECT 'recommendData', (SELECT count(*) FROM event_recommendations), count(*), count(DISTINCT user_id)
FROM kept_events SEMI JOIN with_partner USING (item_id)
