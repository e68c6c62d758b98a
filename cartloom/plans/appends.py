"""Incremental loads for append-only tables.

Each input file maps to its own partitions and overwrites only those. Other partitions are never
read or rewritten, a day can have any number of files, and reloading a file is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.times import utc_date
from cartloom.operators.rows import filter_parsed_not_null
from cartloom.plans import feeds, tables
from cartloom.session import run_concurrently
from cartloom.sources import access_log, files
from cartloom.storage.scratch import temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

DAILY_LOG = Table(
    "logsByDay",
    f"{tables.LOGS.schema}, event_date date, file_date date",
    partition_by=("event_date", "file_date", "file_id"),
)
ALL_RATINGS = Table(
    "ratingsByOrigin",
    f"{tables.RATINGS.schema}, origin string, file_date date",
    partition_by=("origin", "file_id"),
)


def append_log_files(lines: DataFrame, warehouse: Warehouse) -> None:
    """Parse raw lines and append them to the log table, partitioned by UTC event date even if they arrive late."""
    with temporary_results(warehouse.spark):
        lines = files.with_file_ids(lines)
        events = access_log.parse_events(lines).withColumn(
            "event_date", utc_date("event_time")
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(DAILY_LOG, events),
            lambda: feeds.ACCESS_LOG.set_aside(lines, warehouse),
        )


def summarize_log_days(warehouse: Warehouse) -> DataFrame:
    """Summarize events, late-arriving events and source files for each event date in the log table."""
    return (
        warehouse.read(DAILY_LOG)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("file_date") > F.col("event_date")).alias("late_count"),
            F.count_distinct("file_date").alias("file_count"),
            F.max("file_date").alias("last_file_date"),
        )
    )


def initialize_ratings(ratings: DataFrame, warehouse: Warehouse) -> None:
    """Seed the append-only ratings table from the ratings file, unless it is already seeded."""
    if "file" not in warehouse.partitions(ALL_RATINGS):
        origin_columns = {"origin": F.lit("file"), "file_id": F.lit(files.WHOLE_INPUT)}
        warehouse.replace_partitions(
            ALL_RATINGS, files.with_file_date(ratings).withColumns(origin_columns)
        )


def append_log_ratings(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append a rating for each raw log event that has an item, using the event's preference and UTC date."""
    rating_columns = {
        "rating": F.col("preference"),
        "rated_on": utc_date("event_time"),
        "origin": F.lit("log"),
    }
    with temporary_results(warehouse.spark):
        events = access_log.parse_events(files.with_file_ids(lines))
        warehouse.replace_partitions(
            ALL_RATINGS,
            filter_parsed_not_null(events, "item_id").withColumns(rating_columns),
        )
