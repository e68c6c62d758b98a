-- uses: star_ratings
SELECT a.item_id AS item1, b.item_id AS item2,
    round(sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))), 9) AS score,
    count(*) AS num_pairs
FROM star_ratings a
JOIN star_ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL
HAVING score > 0.96 AND num_pairs > 10
