-- uses: user_days
SELECT activity_date,
    count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT day AS activity_date FROM user_days)
JOIN user_days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
