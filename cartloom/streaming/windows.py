"""Event-time window aggregations.

Each micro-batch's counts per time slot are stored by date partition, and the aggregates for the affected
dates are recomputed from them. Open windows are therefore visible immediately, and files may arrive in any order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.functions.times import DAY, HOUR, time_bucket, utc_date
from cartloom.operators.ranking import top_k
from cartloom.operators.rows import filter_parsed_not_null, filter_valid_events
from cartloom.recommend.lists import LIST_LENGTH
from cartloom.sources import access_log, action_log
from cartloom.storage.table import Table
from cartloom.storage.warehouse import expand_date_partitions, distinct_partitions
from cartloom.streaming.lateness import is_too_late
from cartloom.streaming.output import StreamOutput

WINDOW_STEP = 6 * HOUR

_SLOT_SCHEMA = "slot_start timestamp, event_date date, batch_id bigint"
_BY_DAY = ("event_date",)
_BY_DAY_AND_BATCH = ("event_date", "batch_id")

SERVER_SLOTS = Table(
    "serverSlotTotals",
    f"server_name string, request_count bigint, error_count bigint, {_SLOT_SCHEMA}",
    partition_by=_BY_DAY_AND_BATCH,
)
SERVER_HOURS = Table(
    "serverHours",
    "server_name string, hour_start timestamp, request_count bigint, error_count bigint, alert boolean, "
    "event_date date",
    partition_by=_BY_DAY,
)
TOO_LATE_LINES = Table("tooLateLogLines", "file_date date, raw_line string")

ITEM_SLOTS = Table(
    "itemSlotTotals",
    f"item_id bigint, action_count bigint, {_SLOT_SCHEMA}",
    partition_by=_BY_DAY_AND_BATCH,
)
POPULAR_ITEMS = Table(
    "popularItems",
    "window_start timestamp, rank_no int, item_id bigint, action_count bigint, event_date date",
    partition_by=_BY_DAY,
)


def watch_server_errors(
    lines: DataFrame, output: StreamOutput, min_errors: int = 3, min_share: float = 0.2
) -> list[StreamingQuery]:
    """Maintain request and error counts per server and UTC hour, setting ``alert`` when both thresholds are met."""
    warehouse = output.warehouse
    requests = filter_parsed_not_null(
        access_log.parse_events(lines), "event_time", "http_status", "server_name"
    )
    counts = F.count("*").alias("request_count"), F.count_if(
        access_log.has_status_class(500)
    ).alias("error_count")
    errors = F.col("error_count")

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(
            SERVER_SLOTS, _slot_totals(batch_df, batch_id, "server_name", *counts)
        )
        hourly_counts = (
            warehouse.read(SERVER_SLOTS, distinct_partitions(batch_df, "event_date"))
            .groupBy(
                "event_date", "server_name", F.col("slot_start").alias("hour_start")
            )
            .agg(
                F.sum("request_count").alias("request_count"),
                F.sum(errors).alias("error_count"),
            )
            .withColumn(
                "alert",
                (errors >= min_errors) & (errors / F.col("request_count") >= min_share),
            )
        )
        warehouse.replace_partitions(SERVER_HOURS, hourly_counts)

    return [
        output.maintain(
            SERVER_HOURS,
            _assign_slots(requests, HOUR, "server_name", "http_status"),
            update_hourly_counts,
        ),
        output.append(TOO_LATE_LINES, requests.filter(is_too_late())),
    ]


def rank_popular_items(
    rows: DataFrame, output: StreamOutput, k: int = LIST_LENGTH
) -> list[StreamingQuery]:
    """Maintain the top ``k`` items by action count over 24-hour windows that slide every six hours.

    Each action is counted once, in its six-hour slot, and each window is the sum of four slots.
    """
    warehouse = output.warehouse
    actions = filter_valid_events(action_log.parse_actions(rows), "item_id")

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        count = F.count("*").alias("action_count")
        warehouse.replace_partitions(
            ITEM_SLOTS, _slot_totals(batch_df, batch_id, "item_id", count)
        )
        affected_dates = distinct_partitions(batch_df, "event_date")
        window_counts = (
            warehouse.read(
                ITEM_SLOTS, expand_date_partitions(affected_dates, before=1, after=1)
            )
            .withColumn(
                "window_start",
                F.window(
                    "slot_start", f"{DAY} seconds", f"{WINDOW_STEP} seconds"
                ).start,
            )
            .withColumn("event_date", utc_date("window_start"))
            .filter(
                F.col("event_date").isin(
                    expand_date_partitions(affected_dates, before=1, after=0)
                )
            )
            .groupBy("event_date", "window_start", "item_id")
            .agg(F.sum("action_count").alias("action_count"))
        )
        ranked = top_k(
            window_counts, ["window_start"], [F.desc("action_count"), "item_id"], k
        )
        warehouse.replace_partitions(POPULAR_ITEMS, ranked)

    return [
        output.maintain(
            POPULAR_ITEMS,
            _assign_slots(actions, WINDOW_STEP, "item_id"),
            update_rankings,
        )
    ]


def _assign_slots(df: DataFrame, slot_seconds: int, *columns: str) -> DataFrame:
    """Drop rows that arrived too late and select ``columns`` plus the slot start and event date."""
    slot_start = F.timestamp_seconds(
        time_bucket("event_time", slot_seconds) * slot_seconds
    ).alias("slot_start")
    return df.filter(~is_too_late()).select(
        *columns, slot_start, utc_date("event_time").alias("event_date")
    )


def _slot_totals(
    df: DataFrame, batch_id: int, key: str, *aggregates: Column
) -> DataFrame:
    return (
        df.groupBy("event_date", "slot_start", key)
        .agg(*aggregates)
        .withColumn("batch_id", F.lit(batch_id))
    )
