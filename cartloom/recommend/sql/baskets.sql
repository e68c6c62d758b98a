SELECT DISTINCT user_id, item_id
FROM action_log
WHERE action_type = 'Buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
