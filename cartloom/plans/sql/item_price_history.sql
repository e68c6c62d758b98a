-- uses: valid_item_records
WITH prices AS (
    SELECT item_id, price, NULL::DATE AS valid_from FROM shop_items
    UNION ALL
    SELECT item_id, last(price ORDER BY record_id), file_date FROM valid_item_records GROUP BY item_id, file_date
), changes AS (
    SELECT * FROM prices
    QUALIFY [price] IS DISTINCT FROM lag([price]) OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
)
SELECT item_id, row_number() OVER in_order::INTEGER AS version_no, price, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
