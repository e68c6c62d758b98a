"""Definitions of the five tables written by the load jobs and read by the dashboards."""

from cartloom.sources import ratings, records
from cartloom.storage.table import Table

USERS = Table("usersData", records.USERS.schema)
ITEMS = Table("itemsData", records.ITEMS.schema)
RATINGS = Table("ratingData", ratings.SCHEMA)
RECOMMENDATIONS = Table(
    "recommendData",
    "user_id bigint, item1 bigint, item2 bigint, item3 bigint, item4 bigint",
)
LOGS = Table(
    "logsData",
    "user_id bigint, action_type string, preference int, item_id bigint, event_time timestamp",
)

ALL = (USERS, ITEMS, RATINGS, RECOMMENDATIONS, LOGS)
DAILY = (RATINGS, RECOMMENDATIONS)
