"""Popularity rankings, used as a fallback for or alongside similarity-based recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.actions import interest_tenths
from cartloom.functions.times import utc_date, week_start
from cartloom.operators.graph import pagerank
from cartloom.operators.joins import with_totals
from cartloom.operators.ranking import top_k
from cartloom.operators.rows import filter_not_null, filter_valid_events
from cartloom.operators.sequences import get_item_transitions
from cartloom.recommend.lists import LIST_LENGTH
from cartloom.storage.scratch import materialize


def rank_items_by_category(
    events: DataFrame, items: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` items per category by the sum of preference times action weight."""
    popularity = (
        filter_not_null(events, "item_id", "preference")
        .groupBy("item_id")
        .agg(
            (F.sum(interest_tenths()) / 10).alias("popularity"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .join(filter_not_null(items, "category"), "item_id")
    )
    ranked = top_k(popularity, ["category"], [F.desc("popularity"), "item_id"], k)
    return ranked.select("category", "rank_no", "item_id", "popularity", "user_count")


def rank_trending_items(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items per calendar week by week-over-week growth in distinct users."""
    previous_week = (
        Window.partitionBy("item_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending = (
        filter_valid_events(events, "user_id", "item_id")
        .groupBy(week_start(utc_date("event_time")).alias("week_start"), "item_id")
        .agg(F.count_distinct("user_id").alias("user_count"))
        .withColumn(
            "previous_count", F.zeroifnull(F.sum("user_count").over(previous_week))
        )
        .withColumn("growth", F.col("user_count") - F.col("previous_count"))
        .filter(F.col("growth") > 0)
    )
    ranked = top_k(trending, ["week_start"], [F.desc("growth"), "item_id"], k)
    return ranked.select(
        "week_start", "rank_no", "item_id", "user_count", "previous_count", "growth"
    )


def compute_item_transitions(events: DataFrame) -> DataFrame:
    """Compute item-to-item transition counts and each transition's probability given its source item."""
    transitions = materialize(
        get_item_transitions(events)
        .groupBy("from_item", "to_item")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return (
        with_totals(transitions, "from_item", all_steps=F.sum("step_count"))
        .withColumn("probability", F.col("step_count") / F.col("all_steps"))
        .drop("all_steps")
    )


def compute_item_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each item in the item-to-item transition graph."""
    edges = (
        get_item_transitions(events)
        .groupBy("from_item", "to_item")
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, iterations, damping).toDF(
        "item_id", "score", "incoming_steps"
    )
