"""Traffic reports: request timing, traffic sources and server response statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import BUY, is_action
from cartloom.functions.text import ascii_lower, empty_to_null
from cartloom.functions.times import HOUR_BANDS, MINUTE, utc_date
from cartloom.operators.joins import lookup
from cartloom.operators.rows import (
    create_literal_df,
    filter_parsed_not_null,
    filter_valid_events,
)
from cartloom.operators.sequences import with_forward_sum
from cartloom.sources.access_log import has_status_class
from cartloom.storage.scratch import materialize

# Requests per minute at which a user is flagged as a crawler; humans do not reach this rate.
CRAWLER_MIN_PEAK = 15


def action_distribution(actions: DataFrame) -> DataFrame:
    """Compute counts and row shares by action and access path. ``group_level`` distinguishes subtotals from nulls."""
    group_level = F.get(
        F.lit(["both", "action", "path", "total"]), F.grouping_id().cast("int")
    )
    # Pre-aggregate per user, since the cube expands every input row into four grouping sets.
    per_user_counts = actions.groupBy("action_type", "access_path", "user_id").count()
    return (
        per_user_counts.cube("action_type", "access_path")
        .agg(
            group_level.alias("group_level"),
            F.sum("count").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select("group_level", "action_type", "access_path", "row_count", "user_count")
        .withColumn(
            "row_share", F.col("row_count") / actions.agg(F.count("*")).scalar()
        )
    )


def traffic_by_hour_band(events: DataFrame) -> DataFrame:
    """Count events, purchases and users per time-of-day band, using each log line's local time."""
    band_start_by_hour = F.lit(
        [start for start, end in HOUR_BANDS for _ in range(start, end)]
    )
    band_counts = materialize(
        filter_valid_events(events)
        .groupBy(F.get(band_start_by_hour, "local_hour").alias("start_hour"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_action(BUY)).alias("buy_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return (
        create_literal_df(events.sparkSession, ("start_hour", "end_hour"), HOUR_BANDS)
        .join(band_counts, "start_hour", "left")
        .fillna(0)
        .withColumn(
            "event_share",
            F.try_divide("event_count", band_counts.agg(F.sum("event_count")).scalar()),
        )
    )


def daily_server_stats(events: DataFrame) -> DataFrame:
    """Compute HTTP status class counts, error rate and bytes sent per server and UTC day."""
    return (
        filter_parsed_not_null(events, "event_time", "http_status", "server_name")
        .groupBy("server_name", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(has_status_class(300)).alias("redirect_count"),
            F.count_if(has_status_class(400)).alias("client_error_count"),
            F.count_if(has_status_class(500)).alias("server_error_count"),
            (F.count_if(has_status_class(500)) / F.count("*")).alias("error_rate"),
            F.zeroifnull(F.sum("response_size")).alias("bytes_sent"),
        )
    )


def traffic_by_source(events: DataFrame) -> DataFrame:
    """Count requests, users and purchases by referrer host (lowercased, port removed) and browser."""
    host = F.regexp_extract("referrer", "://([^/:?#]*)", 1)
    browser = F.substring_index(F.substring_index("user_agent", "/", 1), " ", 1)
    return events.groupBy(
        empty_to_null(ascii_lower(host)).alias("referrer_host"),
        empty_to_null(browser).alias("browser"),
    ).agg(
        F.count("*").alias("request_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(is_action(BUY)).alias("buy_count"),
    )


def detect_bursts(
    events: DataFrame, min_peak: int = CRAWLER_MIN_PEAK, window_seconds: int = MINUTE
) -> DataFrame:
    """Return the peak window of each user with at least ``min_peak`` events within ``window_seconds``."""
    by_second = filter_valid_events(events).groupBy(
        "user_id", F.unix_seconds("event_time").alias("second")
    )
    return (
        with_forward_sum(
            by_second.agg(F.count("*").alias("events")),
            ["user_id"],
            "events",
            window_seconds,
            "peak_count",
        )
        .filter(F.col("peak_count") >= min_peak)
        .groupBy("user_id")
        .agg(
            F.max("peak_count").alias("peak_count"),
            F.timestamp_seconds(
                F.max_by("second", F.struct("peak_count", -F.col("second")))
            ).alias("peak_start"),
        )
    )


def detect_crawlers(
    events: DataFrame, min_peak: int = CRAWLER_MIN_PEAK, window_seconds: int = MINUTE
) -> DataFrame:
    """Return the ``detect_bursts`` result with each user's total timestamped events and distinct hosts."""
    requests = materialize(
        filter_valid_events(events).select("user_id", "event_time", "client_host")
    )
    bursts = detect_bursts(requests, min_peak, window_seconds)
    return (
        lookup(requests, bursts, "user_id", "inner")
        .groupBy(*bursts.columns)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("client_host").alias("host_count"),
        )
    )
