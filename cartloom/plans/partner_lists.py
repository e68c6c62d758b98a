"""Maintain each item's list of top partner items as new log files arrive.

Each log line is parsed once, and interest scores are stored partitioned by file. Any new visit can
reorder any list, so all lists are recomputed from the stored scores, but only the changed ones
are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.recommend.lists import (
    get_top_partners,
    diff_partner_lists,
    build_partner_lists,
)
from cartloom.recommend.similarity import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    extract_item_visits,
)
from cartloom.sources import access_log, files
from cartloom.storage.scratch import materialize
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

PARTNER_LISTS = Table(
    "partnerLists", "item_id bigint, partners array<bigint>", key=("item_id",)
)
DAILY_INTEREST = Table(
    "dailyInterest",
    "user_id bigint, item_id bigint, tenths bigint, file_date date",
    partition_by=("file_id",),
)


def rebuild_partner_lists(
    log: DataFrame,
    ratings: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Recompute the partner lists from a complete parsed log and overwrite the table."""
    warehouse.replace(
        PARTNER_LISTS,
        build_partner_lists(
            get_top_partners(extract_item_visits(log), ratings, thresholds)
        ),
    )


def refresh_partner_lists(
    new_lines: DataFrame,
    ratings: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Incrementally ingest raw log files and update the partner lists.

    Returns the old and new contents of each list that was added, changed or removed.
    """
    visits = extract_item_visits(
        access_log.parse_events(files.with_file_ids(new_lines)), "file_date", "file_id"
    )
    grouped_visits = visits.groupBy("user_id", "item_id", "file_date", "file_id")
    warehouse.replace_partitions(
        DAILY_INTEREST, grouped_visits.agg(F.sum("tenths").alias("tenths"))
    )

    new_lists = build_partner_lists(
        get_top_partners(warehouse.read(DAILY_INTEREST), ratings, thresholds)
    )
    changes = materialize(diff_partner_lists(warehouse.read(PARTNER_LISTS), new_lists))
    is_removed = F.col("change_type") == "removed"
    warehouse.upsert(
        PARTNER_LISTS,
        changes.withColumnRenamed("new_partners", "partners"),
        delete=is_removed,
    )
    return changes
