"""SQL queries and views over the stored tables for dashboards and their users."""

from cartloom.plans import tables
from cartloom.storage.table import Target
from cartloom.storage.warehouse import Warehouse

# Dashboard landing page. Each table is pre-aggregated to one row per item before being joined to the catalog.
CATEGORY_OVERVIEW = """
WITH per_visitor AS (
    SELECT item_id, user_id, count(*) AS events, count_if(action_type = 'Buy') AS buys
    FROM logsData WHERE item_id IS NOT NULL GROUP BY item_id, user_id
), logged AS (
    SELECT item_id, sum(events) AS events, sum(buys) AS buys,
           sum(CASE WHEN usersData.user_id IS NOT NULL THEN buys END) AS member_buys
    FROM per_visitor LEFT JOIN usersData ON per_visitor.user_id = usersData.user_id GROUP BY item_id
), rated AS (
    SELECT item_id, count(*) AS ratings, sum(rating) AS stars
    FROM ratingData WHERE rating BETWEEN 1 AND 5 GROUP BY item_id
), first_choices AS (
    SELECT item1 AS item_id, count(*) AS shown FROM recommendData GROUP BY item1
)
SELECT category,
       count(*) AS item_count,
       CAST(coalesce(sum(events), 0) AS BIGINT) AS event_count,
       CAST(coalesce(sum(buys), 0) AS BIGINT) AS buy_count,
       CAST(coalesce(sum(member_buys), 0) AS BIGINT) AS member_buy_count,
       sum(stars) / sum(ratings) AS mean_rating,
       CAST(coalesce(sum(shown), 0) AS BIGINT) AS first_choice_count
FROM itemsData
LEFT JOIN logged USING (item_id)
LEFT JOIN rated USING (item_id)
LEFT JOIN first_choices USING (item_id)
GROUP BY category
"""

# Row count and control total for each job's output, for reconciliation with the upstream systems.
CONTROL_TOTALS = """
SELECT job_name, row_count, CAST(coalesce(total, 0) AS BIGINT) AS control_total
FROM (
    SELECT 'items_upsert' AS job_name, count(*) AS row_count, sum(price) AS total FROM currentItems
    UNION ALL SELECT 'ratings_upsert', count(*), sum(rating) FROM currentRatings
    UNION ALL SELECT 'ratings_append_from_log', count(*), sum(rating) FROM ratingsByOrigin
    UNION ALL SELECT 'access_log_rejects', count(*), sum(length(raw_line)) FROM rejectedLogLines
    UNION ALL SELECT 'stream_weighted_ratings', count(*), sum(event_count) FROM weightedRatings
    UNION ALL SELECT 'stream_item_rating_averages', count(*), sum(rating_sum) FROM itemAverages
)
"""


def register_views(target: Target) -> list[str]:
    """Register the current snapshot of each table as a temp view of the same name, and return the names.

    Covers every table in a warehouse; for other targets, whichever of the five core tables exist.
    Call this again after a job writes to refresh the views.
    """
    existing_tables = (
        target.tables()
        if isinstance(target, Warehouse)
        else list(filter(target.exists, tables.ALL))
    )
    for table in existing_tables:
        target.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]
