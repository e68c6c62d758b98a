-- uses: ranked_partners
SELECT item_id, list(partner ORDER BY rank_no) AS partners FROM ranked_partners WHERE rank_no <= 4 GROUP BY item_id
