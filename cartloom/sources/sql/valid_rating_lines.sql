SELECT
    try_cast(fields[1] AS BIGINT) AS user_id,
    try_cast(fields[2] AS BIGINT) AS item_id,
    try_cast(fields[3] AS INTEGER) AS rating,
    try_cast(regexp_extract(fields[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS rated_on
FROM (SELECT string_split(raw_line, chr(9)) AS fields FROM rating_lines)
WHERE len(fields) = 4
    AND regexp_full_match(fields[1], '\d{1,18}')
    AND regexp_full_match(fields[2], '\d{1,18}')
    AND fields[3] IN ('1', '2', '3', '4', '5')
