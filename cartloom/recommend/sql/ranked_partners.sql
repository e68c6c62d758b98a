-- uses: similar_item_pairs
SELECT item1 AS item_id, item2 AS partner, score, num_pairs,
    row_number() OVER (PARTITION BY item1 ORDER BY score DESC, num_pairs DESC, item2) AS rank_no
FROM similar_item_pairs
