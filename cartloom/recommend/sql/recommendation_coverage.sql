-- uses: ranked_partners
SELECT category, count(*) AS item_count,
    count(*) FILTER (item_id IN (SELECT item_id FROM ranked_partners)) AS with_partners,
    count(listed.partner) AS recommended,
    count(listed.partner) / count(*) AS coverage
FROM shop_items
LEFT JOIN (SELECT DISTINCT partner FROM ranked_partners WHERE rank_no <= 4) listed ON listed.partner = item_id
GROUP BY category
