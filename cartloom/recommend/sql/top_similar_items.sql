-- uses: ranked_partners, partner_lists
SELECT item_id, partners[1] AS item1, partners[2] AS item2, partners[3] AS item3, partners[4] AS item4,
    max(score) AS best_score, count(*) AS partner_count
FROM partner_lists
JOIN ranked_partners USING (item_id)
GROUP BY ALL
