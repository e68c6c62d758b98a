-- uses: log_events
SELECT server_name, event_time::DATE AS event_date, count(*) AS request_count,
    count(*) FILTER (http_status BETWEEN 300 AND 399) AS redirect_count,
    count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_error_count,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_error_count,
    server_error_count / request_count AS error_rate,
    coalesce(sum(response_size), 0)::BIGINT AS bytes_sent
FROM log_events
WHERE event_time IS NOT NULL AND http_status IS NOT NULL AND server_name IS NOT NULL
GROUP BY server_name, event_date
