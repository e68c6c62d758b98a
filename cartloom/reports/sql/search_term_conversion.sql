-- uses: log_events
WITH searches AS (
    SELECT user_id,
        trim(translate(search_term, '+ABCDEFGHIJKLMNOPQRSTUVWXYZ', ' abcdefghijklmnopqrstuvwxyz'), ' ') AS term,
        EXISTS (
            SELECT 1 FROM log_events b
            WHERE b.user_id = s.user_id AND b.action_type = 'Buy'
                AND b.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 30 MINUTE
        ) AS converted
    FROM log_events s
    WHERE event_time IS NOT NULL
)
SELECT term AS search_term, count(*) AS search_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (converted) AS converted_count, converted_count / search_count AS conversion_rate
FROM searches
WHERE term <> ''
GROUP BY term
