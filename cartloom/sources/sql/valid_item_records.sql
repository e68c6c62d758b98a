-- uses: record_fields
SELECT
    try_cast(fields[1] AS BIGINT) AS item_id,
    fields[2] AS item_name,
    try_cast(regexp_extract(fields[3], '^-?\d{1,9}$') AS INTEGER) AS price,
    fields[4] AS category,
    file_date,
    record_id
FROM record_fields
WHERE kind = 'item' AND len(fields) = 4 AND regexp_full_match(fields[1], '\d{1,18}')
