-- uses: log_events
SELECT user_id, max(in_span) AS peak_count, first(event_time ORDER BY in_span DESC, event_time) AS peak_start,
    count(*) AS event_count, count(DISTINCT client_host) AS host_count
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING
    ) AS in_span
    FROM log_events
    WHERE event_time IS NOT NULL
)
GROUP BY user_id
HAVING peak_count >= 15
