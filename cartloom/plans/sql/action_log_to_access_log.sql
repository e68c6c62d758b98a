-- uses: timed_actions
SELECT format(
    '- - - [{} +0000] {} {} GET {} HTTP/1.0 - - - - - -',
    strftime(event_time, '%d/%b/%Y:%H:%M:%S'), preference, user_id,
    CASE action_type
        WHEN 'ItemSearch' THEN 'search?q=' || regexp_replace(coalesce(category, ''), '[\r\n]', ' ', 'g')
        ELSE action_type || '?item_id=' || item_id
    END
) AS raw_line
FROM timed_actions
LEFT JOIN shop_items USING (item_id)
WHERE user_id >= 0 AND item_id >= 0 AND preference >= 0 AND action_type IN ('View', 'AddtoCart', 'Buy', 'ItemSearch')
