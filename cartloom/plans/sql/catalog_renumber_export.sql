SELECT item_id, 100000 + row_number() OVER (ORDER BY item_id) AS new_id, item_name,
    (round_even(price / 1000, 0) * 10)::INTEGER AS new_price, category
FROM shop_items
