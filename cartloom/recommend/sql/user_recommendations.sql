-- uses: log_events, ranked_partners
WITH candidates AS (
    SELECT e.user_id, partner, max(score) AS score
    FROM log_events e
    JOIN ranked_partners p ON p.item_id = e.item_id AND rank_no <= 4
    ANTI JOIN log_events seen ON seen.user_id = e.user_id AND seen.item_id = partner
    GROUP BY ALL
)
SELECT user_id, best[1] AS item1, best[2] AS item2, best[3] AS item3, best[4] AS item4
FROM (SELECT user_id, list(partner ORDER BY score DESC, partner) AS best FROM candidates GROUP BY user_id)
