-- uses: log_events, top_similar_items
SELECT user_id, item1, item2, item3, item4 FROM log_events JOIN top_similar_items USING (item_id)
