"""Streaming sessionization of out-of-order user actions.

Spark's session window emits a session only after the watermark closes it. This job also emits open
sessions, and merges two when a late action bridges the gap. Each micro-batch is aggregated by time
slot and stored in date partitions, then sessions are rebuilt from its earliest date onward. Sessions
open at the start of that date resume from a stored aggregate, so even very long ones need no lookback.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.functions.actions import BUY, is_action
from cartloom.functions.times import time_bucket, utc_date
from cartloom.operators.rows import filter_valid_events
from cartloom.operators.sequences import SESSION_GAP, sessionize
from cartloom.session import run_concurrently
from cartloom.sources import action_log
from cartloom.storage.scratch import materialize
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse, distinct_partitions
from cartloom.streaming.lateness import is_too_late
from cartloom.streaming.output import StreamOutput

# Schema of a partial session, and the aggregate functions used to merge partial sessions.
_PARTIAL_SESSION_SCHEMA = "user_id bigint, first_time timestamp, last_time timestamp, action_count bigint, buy_count bigint"
_MERGE_AGGREGATES = {
    "first_time": F.min,
    "last_time": F.max,
    "action_count": F.sum,
    "buy_count": F.sum,
}

SESSION_SLOTS = Table(
    "sessionSlots",
    f"{_PARTIAL_SESSION_SCHEMA}, event_date date, batch_id bigint",
    partition_by=("event_date", "batch_id"),
)
# Both tables below are partitioned by the date on which a session expires if no further action arrives.
OPEN_AT_MIDNIGHT = Table(
    "sessionsAtMidnight",
    f"{_PARTIAL_SESSION_SCHEMA}, expires_on date",
    partition_by=("expires_on",),
)
SESSIONS = Table(
    "sessions",
    "user_id bigint, session_start timestamp, session_end timestamp, action_count bigint, buy_count bigint, "
    "expires_on date",
    partition_by=("expires_on",),
)


def keep_sessions(rows: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Maintain one row per session, including open ones. More than 30 minutes of inactivity ends a session."""
    warehouse = output.warehouse
    actions_df = filter_valid_events(action_log.parse_actions(rows), "user_id").filter(
        ~is_too_late()
    )
    partial_sessions_df = actions_df.select(
        "user_id",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).alias("action_count"),
        is_action(BUY).cast("int").alias("buy_count"),
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(
            SESSION_SLOTS,
            _merge_by_slot(batch_df).withColumn("batch_id", F.lit(batch_id)),
        )
        _rebuild_from(
            min(distinct_partitions(batch_df, utc_date("last_time"))), warehouse
        )

    return [output.maintain(SESSIONS, partial_sessions_df, update_sessions)]


def _rebuild_from(start_date: str, warehouse: Warehouse) -> None:
    def list_affected_dates(table: Table) -> list[str]:
        return [date for date in warehouse.partitions(table) if date >= start_date]

    carryover_df = warehouse.read(OPEN_AT_MIDNIGHT, [start_date])
    slots_df = _merge_by_slot(
        warehouse.read(SESSION_SLOTS, list_affected_dates(SESSION_SLOTS)).unionByName(
            carryover_df, allowMissingColumns=True
        )
    )
    cumulative_window = Window.partitionBy("user_id", "session_no").orderBy(
        "event_date"
    )
    cumulative_df = materialize(
        _merge_partial_sessions(sessionize(slots_df), "session_no")
        .withColumns(
            {
                name: agg_fn(name).over(cumulative_window)
                for name, agg_fn in _MERGE_AGGREGATES.items()
            }
        )
        .withColumn("is_whole", F.lead("event_date").over(cumulative_window).isNull())
        .withColumn(
            "expires_on",
            utc_date(F.timestamp_seconds(F.unix_seconds("last_time") + SESSION_GAP)),
        )
    )
    sessions_df = cumulative_df.filter("is_whole").withColumnsRenamed(
        {"first_time": "session_start", "last_time": "session_end"}
    )
    open_at_midnight_df = cumulative_df.filter(
        (F.col("event_date") >= start_date)
        & (F.col("expires_on") > F.col("event_date"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(
            SESSIONS, sessions_df, covering=list_affected_dates(SESSIONS)
        ),
        lambda: warehouse.replace_partitions(OPEN_AT_MIDNIGHT, open_at_midnight_df),
    )


def _merge_by_slot(partial_sessions_df: DataFrame) -> DataFrame:
    return _merge_partial_sessions(
        partial_sessions_df.withColumn("slot", time_bucket("last_time", SESSION_GAP)),
        "slot",
    )


def _merge_partial_sessions(
    partial_sessions_df: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate partial sessions to one row per user, ``group_col`` and date."""
    return partial_sessions_df.groupBy(
        "user_id", group_col, utc_date("last_time").alias("event_date")
    ).agg(*(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()))
