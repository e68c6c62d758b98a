-- The events of the raw log, with all their fields.
-- uses: log_lines
SELECT
    file_date,
    raw_line,
    tokens[1] AS client_host,
    local_time - to_minutes(
        try_cast(stamp[23:25] AS INTEGER) * 60 + try_cast(stamp[23] || stamp[26:27] AS INTEGER)
    ) AS event_time,
    hour(local_time) AS local_hour,
    try_cast(tokens[6] AS INTEGER) AS preference,
    try_cast(tokens[7] AS BIGINT) AS user_id,
    tokens[8] AS http_method,
    regexp_extract(tokens[9], '^[A-Za-z0-9_]*') AS action_type,
    CASE WHEN length(item_digits) <= 18 THEN try_cast(item_digits AS BIGINT) END AS item_id,
    CASE WHEN length(quantity_digits) <= 9 THEN try_cast(quantity_digits AS INTEGER) END AS quantity,
    CASE WHEN starts_with(tokens[9], 'search?q=')
        THEN substr(array_to_string(tokens[9:coalesce(protocol - 1, 9)], ' '), 10) END AS search_term,
    try_cast(regexp_extract(tokens[protocol + 1], '^[0-9]{1,9}$') AS INTEGER) AS http_status,
    try_cast(regexp_extract(tokens[protocol + 2], '^[0-9]{1,9}$') AS INTEGER) AS response_size,
    tokens[protocol + 3] AS referrer,
    tokens[protocol + 4] AS server_name,
    tokens[protocol + 5] AS url_path,
    CASE WHEN len(tokens) >= protocol + 6 THEN array_to_string(tokens[protocol + 6:], ' ') END AS user_agent
FROM (
    SELECT
        *,
        tokens[4] || ' ' || tokens[5] AS stamp,
        CASE WHEN regexp_full_match(stamp, '\[\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]((0\d|1[0-7])[0-5]\d|1800)\]')
            THEN try_strptime(stamp[2:21], '%d/%b/%Y:%H:%M:%S') END AS local_time,
        regexp_extract(tokens[9], 'item_id=([0-9]+)', 1) AS item_digits,
        regexp_extract(tokens[9], 'quantity=([0-9]+)', 1) AS quantity_digits,
        9 + list_position([starts_with(token, 'HTTP/') FOR token IN tokens[10:]], true) AS protocol
    FROM log_lines
    WHERE reason IS NULL
)
