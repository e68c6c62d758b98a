-- uses: valid_user_records
WITH merged AS (
    SELECT * EXCLUDE (file_date, record_id)
    FROM (SELECT * FROM shop_users UNION ALL BY NAME SELECT * FROM valid_user_records)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_date DESC NULLS LAST, record_id DESC) = 1
)
SELECT m.*, CASE
    WHEN s.user_id IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged'
END AS change_type
FROM merged m
LEFT JOIN shop_users s ON s.user_id = m.user_id
