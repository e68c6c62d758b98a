SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS pair_count, count(DISTINCT a.user_id) AS user_count
FROM ratings a
JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL
