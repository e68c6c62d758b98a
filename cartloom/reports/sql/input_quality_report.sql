-- uses: log_lines, log_events, logged_actions
WITH ids AS (
    SELECT 'ratings' AS source, user_id, item_id FROM ratings
    UNION ALL SELECT 'action_log', user_id, item_id FROM action_log
    UNION ALL SELECT 'access_log', user_id, item_id FROM log_events
), sizes(table_name, total_rows, distinct_rows) AS (
    SELECT 'ratings', count(*), count(DISTINCT r) FROM ratings r
    UNION ALL SELECT 'action_log', count(*), count(DISTINCT r) FROM action_log r
    UNION ALL SELECT 'access_log', count(*), count(DISTINCT r) FROM access_log r
), failures(table_name, check_name, failed_rows) AS (
    SELECT table_name, 'repeated_row', total_rows - distinct_rows FROM sizes
    UNION ALL SELECT table_name, 'unknown_user',
        (SELECT count(user_id) FROM ids ANTI JOIN shop_users USING (user_id) WHERE source = table_name) FROM sizes
    UNION ALL SELECT table_name, 'unknown_item',
        (SELECT count(item_id) FROM ids ANTI JOIN shop_items USING (item_id) WHERE source = table_name) FROM sizes
    UNION ALL SELECT 'ratings', 'missing_id', count(*) FROM ratings WHERE user_id IS NULL OR item_id IS NULL
    UNION ALL SELECT 'ratings', 'bad_rating', count(*) FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'action_log', 'missing_id', count(*) FROM action_log WHERE user_id IS NULL OR item_id IS NULL
    UNION ALL SELECT 'action_log', 'bad_action', count(*) FROM action_log
        WHERE action_type IS NULL OR action_type NOT IN ('View', 'ItemSearch', 'AddtoCart', 'Buy')
    UNION ALL SELECT 'action_log', 'bad_time', count(*) FROM logged_actions WHERE event_time IS NULL
    UNION ALL SELECT 'access_log', 'malformed', count(reason) FROM log_lines
)
SELECT table_name, check_name, total_rows, failed_rows FROM failures JOIN sizes USING (table_name)
