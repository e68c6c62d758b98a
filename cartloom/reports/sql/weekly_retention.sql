-- uses: user_days
WITH weeks AS (
    SELECT user_id, date_trunc('week', first_day)::DATE AS cohort_week, ((day - cohort_week) // 7)::INTEGER AS week_no
    FROM user_days
)
SELECT cohort_week, week_no, count(DISTINCT user_id) AS active_users, cohort_size,
    active_users / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
