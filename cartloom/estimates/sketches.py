"""Approximate distinct counts, heavy hitters and quantiles from mergeable sketches built independently per task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.times import utc_date, week_start
from cartloom.operators.joins import lookup
from cartloom.operators.rows import (
    explode_tuples,
    filter_not_null,
    filter_parsed_not_null,
    filter_valid_events,
)
from cartloom.storage.table import Table

DAILY_REACH = Table(
    "dailyCategoryReach",
    "category string, event_date date, action_count bigint, users binary",
)

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14
# A KLL sketch of this size takes about 200 KB and has a rank error below 0.05%.
QUANTILE_SKETCH_SIZE = 8000
# Pre-aggregate the per-partition sketches into this many groups so that no single task has to merge them all.
MERGE_GROUPS = 512


def build_daily_reach(log_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Build one ``DAILY_REACH`` row per category and UTC date, with the action count and an HLL sketch of users."""
    return (
        lookup(
            filter_valid_events(log_df, "user_id", "item_id"),
            filter_not_null(items_df, "category"),
            "item_id",
            "inner",
        )
        .groupBy("category", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("action_count"),
            F.hll_sketch_agg("user_id", REGISTER_BITS).alias("users"),
        )
    )


def rollup_weekly_reach(daily_df: DataFrame) -> DataFrame:
    """Roll up ``build_daily_reach`` rows by category and week, plus all-time totals with a null ``week_start``."""
    periods = F.explode(F.array(week_start("event_date"), F.lit(None)))
    return (
        daily_df.withColumn("week_start", periods)
        .groupBy("category", "week_start")
        .agg(
            F.sum("action_count").alias("action_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def find_heavy_hitters(
    events_df: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find items, users and hosts with at least ``min_share`` of the events, in one pass without shuffling events.

    Counts are accurate to within ``error`` times the number of events. Every value that reaches
    ``min_share`` is returned, and no value with a share below ``min_share - 2 * error`` is.
    """
    key_cols = {"item": "item_id", "user": "user_id", "host": "client_host"}
    # A Misra-Gries sketch that tracks m values has a count error below 3.5 / m of its input size.
    max_tracked = math.ceil(3.5 / error)
    cutoff = min_share - error
    sketches_df = events_df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("events"),
        *(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias(name)
            for name, column in key_cols.items()
        ),
    )
    top_k_template = f"approx_top_k_estimate(approx_top_k_combine(`{{}}`, {max_tracked}), {math.ceil(2 / cutoff)})"
    merged_df = (
        sketches_df.groupBy(F.lit("all").alias("scope"))
        .agg(
            F.sum("events").alias("total_events"),
            *(F.expr(top_k_template.format(name)).alias(name) for name in key_cols),
        )
        .withColumns(
            {
                name: F.col(name).cast(
                    "array<struct<key_value string, approx_count bigint>>"
                )
                for name in key_cols
            }
        )
    )
    return (
        merged_df.select(
            explode_tuples(
                ("key_type", "frequent"), [(name, F.col(name)) for name in key_cols]
            ),
            "total_events",
        )
        .select("key_type", F.inline("frequent"), "total_events")
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_count") >= cutoff * F.col("total_events"))
        )
    )


def estimate_size_quantiles(
    events_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate response size percentiles per server. Each estimate is an observed value, not an interpolation."""
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE), ranks
    )
    return (
        filter_parsed_not_null(events_df, "server_name", "response_size")
        .groupBy("server_name", F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.count("*").alias("requests"),
            F.kll_sketch_agg_bigint("response_size", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("server_name")
        .agg(
            F.sum("requests").alias("request_count"),
            quantiles.cast("array<int>").alias("approx_size"),
        )
        .withColumn("percentile_no", F.lit(list(percentiles)))
        .select(
            "server_name",
            "request_count",
            F.inline(F.arrays_zip("percentile_no", "approx_size")),
        )
        .select("server_name", "percentile_no", "request_count", "approx_size")
    )
