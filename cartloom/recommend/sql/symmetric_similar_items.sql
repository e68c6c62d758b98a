-- uses: ranked_partners
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, num_pairs DESC, partner)::INTEGER AS rank_no,
    partner AS similar_item_id, score, num_pairs
FROM (
    SELECT item_id, partner, score, num_pairs FROM ranked_partners
    UNION ALL SELECT partner, item_id, score, num_pairs FROM ranked_partners
)
QUALIFY rank_no <= 4
