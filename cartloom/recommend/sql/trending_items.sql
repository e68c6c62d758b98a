-- uses: timed_actions
WITH weeks AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, item_id, count(DISTINCT user_id) AS user_count
    FROM timed_actions
    GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(p.user_count, 0) AS previous_count, w.user_count - previous_count AS growth
    FROM weeks w
    LEFT JOIN weeks p ON p.item_id = w.item_id AND p.week_start = w.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, item_id)::INTEGER AS rank_no,
    item_id, user_count, previous_count, growth
FROM compared
WHERE growth > 0
QUALIFY rank_no <= 10
