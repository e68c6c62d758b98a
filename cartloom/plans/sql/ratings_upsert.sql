-- uses: star_ratings, valid_rating_lines
SELECT user_id, item_id, rating, rated_on, CASE
    WHEN was_stored THEN 'unchanged'
    WHEN bool_or(was_stored) OVER (PARTITION BY user_id, item_id) THEN 'updated'
    ELSE 'inserted'
END AS change_type
FROM (SELECT *, true AS was_stored FROM star_ratings UNION ALL SELECT *, false FROM valid_rating_lines)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_on DESC NULLS LAST, rating DESC, was_stored DESC
) = 1
