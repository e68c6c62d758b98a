SELECT sex, age_decade, category, count(*) AS buy_count, count(DISTINCT user_id) AS buyer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sex, age_decade) AS buy_share
FROM action_log
JOIN shop_items USING (item_id)
JOIN (
    SELECT user_id, sex,
        CASE WHEN birthdate <= '2024-04-01'
            THEN (year(age(DATE '2024-04-01', birthdate)) // 10 * 10)::INTEGER END AS age_decade
    FROM shop_users
) USING (user_id)
WHERE action_type = 'Buy'
GROUP BY sex, age_decade, category
