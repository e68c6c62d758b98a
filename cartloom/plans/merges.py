"""Upserts into the current-state tables for users, items and ratings.

Every stored row is versioned and is replaced only by a higher version, so merges are idempotent
and independent of ordering and batching. A merge writes the incoming rows as a separate layer,
so its cost scales with the size of the batch rather than the table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.ranking import get_latest_records
from cartloom.operators.rows import filter_not_null, create_empty_df
from cartloom.plans import feeds
from cartloom.session import run_concurrently
from cartloom.sources import ratings, records
from cartloom.storage.scratch import temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

_ARRIVAL_SCHEMA = "file_date date, record_id bigint"


@dataclass(frozen=True)
class MergeInputs:
    """The table snapshot ``before`` a merge and the latest incoming row per key (``delivered``)."""

    table: Table
    content: list[str]
    before: DataFrame
    delivered: DataFrame

    def changes(self) -> DataFrame:
        """Return the current row for each incoming key, with its ``change_type``: inserted, updated or unchanged."""
        key = list(self.table.key)
        row_struct = F.struct(*self.table.columns)
        old, new = F.col("old"), F.col("new")
        old_version, new_version = (
            F.struct(*(side[name] for name in self.table.version))
            for side in (old, new)
        )
        old_content, new_content = (
            F.struct(*(side[name] for name in self.content)) for side in (old, new)
        )
        use_incoming = old.isNull() | (new_version >= old_version)
        change_type = F.when(old.isNull(), "inserted").when(
            use_incoming & (new_content != old_content), "updated"
        )
        matched_df = self.before.join(self.delivered, key, "left_semi").select(
            *key, row_struct.alias("old")
        )
        joined_df = self.delivered.select(*key, row_struct.alias("new")).join(
            matched_df, key, "left"
        )
        resolved_df = joined_df.withColumn(
            "row", F.when(use_incoming, new).otherwise(old)
        )
        return resolved_df.select(
            "row.*", change_type.otherwise("unchanged").alias("change_type")
        )

    def whole_table(self) -> DataFrame:
        """Return the full merged table: the ``changes`` plus all other rows, marked as unchanged."""
        unmatched_df = self.before.join(
            self.delivered, list(self.table.key), "left_anti"
        )
        return unmatched_df.withColumn("change_type", F.lit("unchanged")).unionByName(
            self.changes()
        )


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table and the feed that updates it. ``usable`` filters the full snapshot used to initialize it."""

    table: Table
    feed: feeds.Feed
    usable: Callable[[DataFrame], DataFrame]

    def start(self, snapshot_df: DataFrame, warehouse: Warehouse) -> None:
        """Initialize the table's base from a typed full snapshot, unless a base already exists.

        Version columns missing from the snapshot are null, so rows merged earlier or later take precedence.
        """
        if warehouse.exists(self.table):
            return
        existing_partitions = warehouse.partitions(self.table)
        existing_df = (
            warehouse.read(self.table)
            if existing_partitions
            else create_empty_df(warehouse.spark, self.table.schema)
        )
        combined_df = existing_df.unionByName(
            self.usable(snapshot_df), allowMissingColumns=True
        )
        warehouse.replace(
            self.table,
            get_latest_records(combined_df, self.table.key, self.table.version),
        )

    def merge(self, raw_df: DataFrame, warehouse: Warehouse) -> MergeInputs:
        """Upsert a batch's valid rows and quarantine the rest. Existing rows are read only if the result is evaluated."""
        latest_df = get_latest_records(
            self.feed.accepted(raw_df).select(*self.table.columns),
            self.table.key,
            self.table.version,
        )
        with temporary_results(warehouse.spark):
            layer, _ = run_concurrently(
                warehouse.spark,
                lambda: warehouse.upsert(self.table, latest_df),
                lambda: self.feed.set_aside(raw_df, warehouse),
            )
        existing_df = warehouse.read_before(self.table, layer)
        incoming_df = warehouse.read_layer(self.table, layer)
        return MergeInputs(
            self.table, self.feed.table.columns, existing_df, incoming_df
        )


# Keep the latest rating. Null dates sort as oldest, and same-day ties go to the higher rating.
RATINGS = UpsertTable(
    Table(
        "currentRatings",
        ratings.SCHEMA,
        key=("user_id", "item_id"),
        version=("rated_on", "rating"),
    ),
    feeds.RATINGS,
    usable=ratings.star_ratings,
)
USERS = UpsertTable(
    Table(
        "currentUsers",
        f"{records.USERS.schema}, {_ARRIVAL_SCHEMA}",
        key=("user_id",),
        version=("file_date", "record_id"),
    ),
    feeds.USERS,
    usable=lambda users: filter_not_null(users, "user_id"),
)
ITEMS = UpsertTable(
    Table(
        "currentItems",
        f"{records.ITEMS.schema}, {_ARRIVAL_SCHEMA}",
        key=("item_id",),
        version=("file_date", "record_id"),
    ),
    feeds.ITEMS,
    usable=lambda items: filter_not_null(items, "item_id"),
)
