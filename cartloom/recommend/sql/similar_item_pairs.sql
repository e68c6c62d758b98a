-- uses: item_similarity
SELECT * FROM item_similarity WHERE score > 0.96 AND num_pairs > 1000
