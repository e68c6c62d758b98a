-- The days on which each user acted, and the first of them.
-- uses: logged_actions
SELECT DISTINCT user_id, event_time::DATE AS day, min(event_time::DATE) OVER (PARTITION BY user_id) AS first_day
FROM logged_actions
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
