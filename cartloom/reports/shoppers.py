"""User reports: activity, sessions and retention.

Windows partitioned by user operate on one row per day, week or time bucket, so partition size is
bounded by the time range rather than by the user's event count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.actions import BUY, SEARCH, interest_tenths, is_action
from cartloom.functions.numbers import sum_if
from cartloom.functions.times import time_bucket, utc_date, week_start
from cartloom.operators.joins import lookup
from cartloom.operators.rows import filter_not_null, filter_valid_events
from cartloom.operators.sequences import SESSION_GAP, sessionize
from cartloom.storage.scratch import materialize


def sessions(log_df: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Return one row per user session. Inactivity longer than ``gap_seconds`` starts a new session."""
    events = materialize(
        filter_valid_events(log_df).select(
            "user_id", "event_time", "item_id", is_action(BUY).alias("is_buy")
        )
    )
    events = events.withColumn("slot", time_bucket("event_time", gap_seconds))
    time_buckets = events.groupBy("user_id", "slot").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    return (
        lookup(
            events, sessionize(time_buckets, gap_seconds), ["user_id", "slot"], "inner"
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_distinct("item_id").alias("item_count"),
            F.count_if("is_buy").alias("buy_count"),
        )
    )


def count_active_users(
    log_df: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Count daily active users, active users per trailing window and new users for each day with activity.

    On any given day, a user is attributed to their most recent active day. Each active day therefore
    covers its user until their next one, which reduces exact distinct counts to simple sums.
    """
    max_window_days = F.lit(max(window_days))
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), max_window_days
    )
    cohorts = (
        filter_valid_events(log_df, "user_id")
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
        .select(
            "day",
            days_covered.alias("days"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days", "is_first")
        .count()
    )
    day_offset = F.col("age")
    return (
        cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("day", day_offset).alias("activity_date"))
        .agg(
            *(
                sum_if(day_offset < days, "count").alias(f"users_{days}d")
                for days in (1, *window_days)
            ),
            sum_if((day_offset == 0) & F.col("is_first"), "count").alias("new_users"),
        )
        .filter(F.col("users_1d") > 0)
    )


def weekly_retention(log_df: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, assigning each user to the week they were first seen."""
    return (
        filter_valid_events(log_df, "user_id")
        .select("user_id", week_start(utc_date("event_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def demographic_preferences(
    log_df: DataFrame, users: DataFrame, items: DataFrame, as_of_date: date
) -> DataFrame:
    """Count purchases and buyers by sex, age decade and category, excluding unknown users and items."""
    purchases = (
        filter_not_null(log_df, "user_id", "item_id")
        .filter(is_action(BUY))
        .select("user_id", "item_id")
    )
    user_category_counts = (
        lookup(purchases, items, "item_id", "inner")
        .groupBy("user_id", "category")
        .count()
    )
    demographics = users.select(
        "user_id",
        "sex",
        _age_decade(F.col("birthdate"), as_of_date).alias("age_decade"),
    )
    return (
        lookup(user_category_counts, demographics, "user_id", "inner")
        .groupBy("sex", "age_decade", "category")
        .agg(F.sum("count").alias("buy_count"), F.count("*").alias("buyer_count"))
        .withColumn(
            "buy_share",
            F.col("buy_count")
            / F.sum("buy_count").over(Window.partitionBy("sex", "age_decade")),
        )
    )


def category_interest(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute action-weighted interest, event count and search count per user and catalog category.

    An event is attributed to its item's category or, if it has no item, to the category equal to its search term.
    """
    categorized_items = filter_not_null(items, "item_id", "category")
    term_categories = categorized_items.select(
        F.col("category").alias("search_term"), "category"
    ).distinct()
    categories = categorized_items.select("item_id", "category").unionByName(
        term_categories, allowMissingColumns=True
    )
    keyed_events = events.withColumn(
        "search_term", F.when(F.isnull("item_id"), F.col("search_term"))
    )
    return (
        lookup(keyed_events, categories, ["item_id", "search_term"], "inner")
        .groupBy("user_id", "category")
        .agg(
            (F.sum(interest_tenths()) / 10).alias("interest"),
            F.count("*").alias("event_count"),
            F.count_if(is_action(SEARCH)).alias("search_count"),
        )
    )


def with_attributes(log_df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Enrich each log row with item and user attributes, and flag whether each lookup matched."""
    df = log_df.select("user_id", "item_id", "action_type", "event_time")
    df = lookup(df, items.withColumn("listed_item", F.lit(True)), "item_id")
    df = lookup(
        df,
        users.select("user_id", "sex", "birthdate", F.lit(True).alias("listed_user")),
        "user_id",
    )
    match_flags = {
        "item_known": F.isnotnull("listed_item"),
        "user_known": F.isnotnull("listed_user"),
    }
    return df.withColumns(match_flags).drop("listed_item", "listed_user")


def _age_decade(birthdate: Column, as_of_date: date) -> Column:
    is_before_birthday = (
        F.month(birthdate) * 100 + F.day(birthdate)
        > as_of_date.month * 100 + as_of_date.day
    )
    age = as_of_date.year - F.year(birthdate) - is_before_birthday.cast("int")
    return F.when(birthdate <= as_of_date, age - age % 10)
