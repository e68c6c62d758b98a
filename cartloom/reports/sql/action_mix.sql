SELECT ['both', 'action', 'path', 'total'][grouping(action_type, access_path) + 1] AS group_level,
    action_type, access_path, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    count(*) / (SELECT count(*) FROM action_log) AS row_share
FROM action_log
GROUP BY CUBE (action_type, access_path)
HAVING count(*) > 0
