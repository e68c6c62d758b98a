-- uses: rater_overlaps
WITH RECURSIVE links AS (
    SELECT unnest([item1, item2]) AS item_id, unnest([item2, item1]) AS other
    FROM rater_overlaps
    WHERE shared >= 3 AND 5 * shared >= raters1 + raters2 - shared
), reached(item_id, other) AS (
    SELECT item_id, other FROM links
    UNION SELECT reached.item_id, links.other FROM reached JOIN links ON links.item_id = reached.other
)
SELECT item_id, min(other) AS group_id, count(*) AS group_size, max(link_count) AS link_count
FROM reached
JOIN (SELECT item_id, count(*) AS link_count FROM links GROUP BY item_id) USING (item_id)
GROUP BY item_id
