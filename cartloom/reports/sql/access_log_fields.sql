-- uses: log_events
SELECT client_host, event_time, user_id, http_method, quantity, search_term,
    http_status, response_size, referrer, server_name, url_path, user_agent
FROM log_events
