-- uses: logged_actions
SELECT a.user_id, a.item_id, action_type, event_time, item_name, price, category, sex, birthdate,
    i.item_id IS NOT NULL AS item_known, u.user_id IS NOT NULL AS user_known
FROM logged_actions a
LEFT JOIN shop_items i ON i.item_id = a.item_id
LEFT JOIN shop_users u ON u.user_id = a.user_id
