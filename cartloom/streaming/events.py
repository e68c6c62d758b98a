"""Streaming jobs that write at most one output row per input log line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.functions.times import utc_date
from cartloom.operators.joins import lookup
from cartloom.operators.rows import filter_parsed_not_null
from cartloom.plans import feeds, tables
from cartloom.plans.partner_lists import PARTNER_LISTS
from cartloom.sources import access_log
from cartloom.storage.table import Table
from cartloom.storage.warehouse import distinct_partitions
from cartloom.streaming.output import StreamOutput

EVENTS = Table("liveLogs", tables.LOGS.schema)
MALFORMED_LINES = Table("liveRejectedLogLines", feeds.ACCESS_LOG.quarantine.schema)
LIVE_RECOMMENDATIONS = Table(
    "liveRecommendations",
    "user_id bigint, item_id bigint, event_time timestamp, partners array<bigint>",
    partition_by=("batch_id",),
)
DEDUPLICATED_LINES = Table(
    "distinctLogLines",
    "raw_line string, first_file_date date, user_id bigint, event_time timestamp, event_date date, batch_id bigint",
    partition_by=("event_date", "batch_id"),
)


def ingest(lines: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Append events to the log table regardless of lateness, and quarantine malformed lines."""
    return [
        output.append(EVENTS, access_log.parse_events(lines)),
        output.append(MALFORMED_LINES, feeds.ACCESS_LOG.rejected(lines)),
    ]


def recommend(lines: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Enrich each event with its item's partner list, as stored when the micro-batch is processed.

    The join runs as a batch query so that Spark can split skewed item keys across tasks.
    """
    warehouse = output.warehouse

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = lookup(
            batch_df, warehouse.read(PARTNER_LISTS), "item_id", "inner"
        )
        warehouse.replace_partitions(
            LIVE_RECOMMENDATIONS, enriched_df.withColumn("batch_id", F.lit(batch_id))
        )

    events_df = filter_parsed_not_null(access_log.parse_events(lines), "item_id")
    return [
        output.maintain(
            LIVE_RECOMMENDATIONS,
            events_df.select("user_id", "item_id", "event_time"),
            enrich_batch,
        )
    ]


def drop_copies(lines: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Deduplicate events by raw log line, keeping the first occurrence no matter how late duplicates arrive.

    Streaming state would grow unbounded without a watermark, so each batch is anti-joined against the
    output table instead. Duplicates share an event time, so only the batch's date partitions are read.
    """
    warehouse = output.warehouse
    event_cols = ("raw_line", "user_id", "event_time", "event_date")

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = warehouse.read(
            DEDUPLICATED_LINES, distinct_partitions(batch_df, "event_date")
        ).filter(F.col("batch_id") < batch_id)
        new_lines_df = (
            batch_df.groupBy(*event_cols)
            .agg(F.min("file_date").alias("first_file_date"))
            .join(existing_df, "raw_line", "left_anti")
        )
        warehouse.replace_partitions(
            DEDUPLICATED_LINES, new_lines_df.withColumn("batch_id", F.lit(batch_id))
        )

    events_df = access_log.parse_events(lines).withColumn(
        "event_date", utc_date("event_time")
    )
    return [
        output.maintain(
            DEDUPLICATED_LINES,
            events_df.select(*event_cols, "file_date"),
            append_new_lines,
        )
    ]
