SELECT concat(user_id, chr(9), item_id, chr(9), rating, chr(9), rated_on) AS raw_line FROM ratings
