"""Offline evaluation of recommendations: threshold sweeps, catalog coverage and hit rate."""

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.times import utc_date
from cartloom.operators.joins import lookup
from cartloom.operators.rows import (
    create_literal_df,
    explode_tuples,
    filter_valid_events,
)
from cartloom.recommend.census import THRESHOLD_COLUMNS, SimilarPairCounter
from cartloom.recommend.lists import get_top_partners, generate_candidates
from cartloom.recommend.similarity import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    extract_item_visits,
)
from cartloom.storage.scratch import materialize

SWEPT_SCORE_PERCENTS = (80, 90, 96, 99)
SWEPT_PAIR_COUNTS = (10, 100, 1000, 10000)


def sweep_thresholds(
    visits: DataFrame,
    ratings: DataFrame,
    score_percents: Sequence[int] = SWEPT_SCORE_PERCENTS,
    pair_counts: Sequence[int] = SWEPT_PAIR_COUNTS,
) -> DataFrame:
    """Count the passing pairs, the items with a partner and their events for each threshold combination.

    Pairs are scored once, under the loosest combination.
    """
    visits = materialize(visits)
    combinations = [
        (pct, pct / 100, count)
        for pct, count in itertools.product(score_percents, pair_counts)
    ]
    counter = SimilarPairCounter(
        visits, ratings, [Thresholds(*values) for _, *values in combinations]
    )
    totals = (
        lookup(
            counter.listed(),
            visits.groupBy("item_id").agg(F.count("*").alias("events")),
            "item_id",
            "inner",
        )
        .unionByName(counter.unlisted(), allowMissingColumns=True)
        .groupBy(*THRESHOLD_COLUMNS)
        .agg(
            F.sum("partners").alias("pair_count"),
            F.count("item_id").alias("item_count"),
            F.sum("events").alias("event_count"),
        )
    )
    threshold_grid = create_literal_df(
        visits.sparkSession, ("min_score_pct", *THRESHOLD_COLUMNS), combinations
    )
    results = threshold_grid.join(totals, list(THRESHOLD_COLUMNS), "left").fillna(0)
    return results.select(
        "min_score_pct", "min_pairs", "pair_count", "item_count", "event_count"
    )


def compute_coverage(partners: DataFrame, items: DataFrame) -> DataFrame:
    """Compute catalog coverage per category, with counts of all items, items with partners and recommended items."""
    roles = explode_tuples(
        ("item_id", "has_list"),
        [(F.col("item_id"), True), (F.col("similar_item_id"), False)],
    )
    item_flags = (
        partners.select(roles)
        .groupBy("item_id")
        .agg(
            F.bool_or("has_list").alias("has_list"),
            F.bool_or(~F.col("has_list")).alias("is_listed"),
        )
    )
    return (
        items.join(item_flags, "item_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if("has_list").alias("with_partners"),
            F.count_if("is_listed").alias("recommended"),
        )
        .withColumn("coverage", F.col("recommended") / F.col("item_count"))
    )


def compute_hit_rate(
    events: DataFrame,
    ratings: DataFrame,
    split_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Generate candidates from the data before ``split_date`` and count those that users later visited."""
    visits = materialize(
        extract_item_visits(
            filter_valid_events(events),
            (utc_date("event_time") >= split_date).alias("is_later"),
        )
        .groupBy("user_id", "item_id", "is_later")
        .agg(F.sum("tenths").alias("tenths"))
    )
    train_visits = visits.filter(~F.col("is_later"))
    test_visits = visits.filter("is_later")
    partners = get_top_partners(
        train_visits, ratings.filter(F.col("rated_on") < split_date), thresholds
    )
    per_user = (
        generate_candidates(train_visits, partners)
        .join(test_visits, ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("offered"), F.count("is_later").alias("followed"))
    )
    return per_user.agg(
        F.zeroifnull(F.sum("offered")).alias("offers"),
        F.count("*").alias("users_offered"),
        F.zeroifnull(F.sum("followed")).alias("hits"),
        F.count_if(F.col("followed") > 0).alias("users_hit"),
    )
