-- Each two items with a rater in common: how many they share, and how many each has.
WITH raters AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
)
SELECT a.item_id AS item1, b.item_id AS item2, a.size AS raters1, b.size AS raters2, count(*) AS shared
FROM raters a
JOIN raters b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL
