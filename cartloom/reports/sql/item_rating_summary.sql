SELECT i.item_id, count(rating) AS rating_count, count(DISTINCT user_id) AS rater_count,
    [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS star_counts,
    avg(rating) AS mean_rating, median(rating) AS median_rating, max(rated_on) AS last_rated_on
FROM shop_items i
LEFT JOIN ratings r ON r.item_id = i.item_id AND rating BETWEEN 1 AND 5
GROUP BY i.item_id
