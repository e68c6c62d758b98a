SELECT *, preference * CASE action_type
    WHEN 'Buy' THEN 1.0 WHEN 'AddtoCart' THEN 0.8 WHEN 'ItemSearch' THEN 0.6 ELSE 0.2
END AS interest
FROM action_log
WHERE item_id IS NOT NULL AND preference IS NOT NULL
