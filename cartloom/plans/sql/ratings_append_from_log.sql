-- uses: log_events
SELECT user_id, item_id, rating, rated_on, 'file' AS origin FROM ratings
UNION ALL SELECT user_id, item_id, preference, event_time::DATE, 'log' FROM log_events WHERE item_id IS NOT NULL
