-- The unquoted fields of every well-formed user and item record.
SELECT kind, record_id, file_date, [
    nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1)
] AS fields
FROM (SELECT 'user' AS kind, * FROM user_records UNION ALL SELECT 'item', * FROM item_records)
WHERE regexp_full_match(raw_record || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+')
