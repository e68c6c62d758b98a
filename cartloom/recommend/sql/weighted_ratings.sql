-- uses: event_interest
SELECT user_id, item_id, round(sum(interest), 2)::DOUBLE AS weighted_rating, count(*) AS event_count
FROM event_interest
GROUP BY user_id, item_id
