-- uses: log_events
SELECT
    nullif(translate(
        regexp_extract(referrer, '://([^/:?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS referrer_host,
    nullif(regexp_extract(user_agent, '^[^/ ]*'), '') AS browser,
    count(*) AS request_count, count(DISTINCT user_id) AS user_count, count(*) FILTER (action_type = 'Buy') AS buy_count
FROM log_events
GROUP BY ALL
