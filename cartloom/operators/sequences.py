"""Sessionization, item transitions and time-window operators over event streams.

A bot account can heavily skew the data, so a user's events are never all sorted in a single task.
They are first aggregated by time bucket, leaving at most one summary per user and bucket
regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.times import MINUTE, time_bucket
from cartloom.operators.rows import filter_valid_events
from cartloom.storage.scratch import materialize

SESSION_GAP = 30 * MINUTE


def sessionize(buckets: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add a 1-based, per-user ``session_no`` to time bucket summaries with ``first_time`` and ``last_time``.

    A new session starts after more than ``gap`` seconds of inactivity. Buckets must be no longer
    than ``gap``, so that a session boundary cannot fall inside one.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    idle_seconds = F.unix_seconds("first_time") - F.unix_seconds(
        F.lag("last_time").over(user_window)
    )
    is_session_start = F.coalesce(idle_seconds > gap, F.lit(True))
    return buckets.withColumn("session_no", is_session_start).withColumn(
        "session_no", F.count_if("session_no").over(user_window).cast("int")
    )


def get_item_transitions(actions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row of ``user_id``, ``from_item`` and ``to_item`` per item-to-item transition.

    A user's actions are ordered by time, then item. Two consecutive actions form a transition if
    their items differ and they are at most ``gap`` seconds apart. Transitions are computed within
    each time bucket, then across buckets using the first and last action of each.
    """
    visits = (
        filter_valid_events(actions, "user_id", "item_id")
        .select("user_id", "event_time", "item_id")
        .distinct()
    )
    bucket_window = Window.partitionBy(
        "user_id", time_bucket("event_time", gap)
    ).orderBy("event_time", "item_id")
    within_buckets = materialize(
        visits.withColumns(
            {
                "from_item": F.lag("item_id").over(bucket_window),
                "next_item": F.lead("item_id").over(bucket_window),
            }
        )
    )
    is_bucket_start = F.col("from_item").isNull()
    is_bucket_end = F.col("next_item").isNull()
    user_window = Window.partitionBy("user_id").orderBy("event_time", "item_id")
    idle_seconds = F.unix_seconds("event_time") - F.unix_seconds(
        F.lag("event_time").over(user_window)
    )
    previous_item = F.when(
        is_bucket_start & (idle_seconds <= gap), F.lag("item_id").over(user_window)
    )
    across_buckets = within_buckets.filter(is_bucket_start | is_bucket_end).withColumn(
        "from_item", previous_item
    )
    return (
        within_buckets.unionByName(across_buckets)
        .filter(F.col("from_item") != F.col("item_id"))
        .select("user_id", "from_item", F.col("item_id").alias("to_item"))
    )


def with_nearest(
    df: DataFrame, key: Sequence[str], value_col: str, tolerance: int, output_col: str
) -> DataFrame:
    """Add each row's nearest non-null ``value_col`` as ``output_col``, like an as-of self-join.

    ``df`` must have one row per key and ``second``. The search runs from the current row to
    ``tolerance`` seconds ahead, or back if ``tolerance`` is negative. Both bounds are inclusive.

    Rows are grouped into time buckets as wide as the tolerance, and each non-null value is replicated
    to the adjacent bucket that can match it. Even for a hot key, at most two buckets are sorted together.
    """
    sort_key = -F.col("second") if tolerance > 0 else F.col("second")
    has_value = F.col(value_col).isNotNull()
    replicated = df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), has_value.cast("int")))
    )
    bucket = F.floor(sort_key / abs(tolerance)) + F.col("_copy")
    running_window = (
        Window.partitionBy(*key, bucket)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_value = F.last(
        F.when(has_value, F.struct("second", value_col)), ignorenulls=True
    ).over(running_window)
    is_within_tolerance = F.abs(F.col("second") - F.col("_last.second")) <= abs(
        tolerance
    )
    return (
        replicated.withColumn("_last", last_value)
        .filter(F.col("_copy") == 0)
        .select(
            *df.columns,
            F.when(is_within_tolerance, F.col("_last")[value_col]).alias(output_col)
        )
    )


def with_forward_sum(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    window_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the ``window_seconds`` starting at each row.

    ``df`` must have one row per key and ``second``. Uses the same time bucketing as ``with_nearest``.
    """
    replicated = df.withColumn("_copy", F.explode(F.lit([0, 1])))
    bucket = F.floor(F.col("second") / window_seconds) - F.col("_copy")
    forward_window = (
        Window.partitionBy(*key, bucket)
        .orderBy("second")
        .rangeBetween(Window.currentRow, window_seconds - 1)
    )
    return (
        replicated.withColumn(output_col, F.sum(value_col).over(forward_window))
        .filter(F.col("_copy") == 0)
        .drop("_copy")
    )
