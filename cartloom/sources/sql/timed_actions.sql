-- The logged actions with a user, an item and a readable time.
-- uses: logged_actions
SELECT * FROM logged_actions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
