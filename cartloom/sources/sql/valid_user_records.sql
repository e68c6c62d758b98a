-- uses: record_fields
SELECT
    try_cast(fields[1] AS BIGINT) AS user_id,
    fields[2] AS username,
    fields[3] AS full_name,
    fields[4] AS sex,
    fields[5] AS address,
    fields[6] AS mail,
    try_cast(regexp_extract(fields[7], '^\d{4}-\d\d-\d\d$') AS DATE) AS birthdate,
    file_date,
    record_id
FROM record_fields
WHERE kind = 'user' AND len(fields) = 7 AND regexp_full_match(fields[1], '\d{1,18}')
