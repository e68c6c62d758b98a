-- uses: valid_item_records
WITH merged AS (
    SELECT item_id, item_name, price, category, file_date AS last_file_date
    FROM (SELECT * FROM shop_items UNION ALL BY NAME SELECT * FROM valid_item_records)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_date DESC NULLS LAST, record_id DESC) = 1
)
SELECT m.*, CASE
    WHEN s.item_id IS NULL THEN 'inserted'
    WHEN (m.item_name, m.price, m.category) IS DISTINCT FROM (s.item_name, s.price, s.category) THEN 'updated'
    ELSE 'unchanged'
END AS change_type
FROM merged m
LEFT JOIN shop_items s ON s.item_id = m.item_id
