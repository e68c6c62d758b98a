"""Action-weighted item similarity for the daily recommendations.

A user's *interest* ``w`` in an item is the sum of preference times action weight over their log rows.
Two items are compared if at least one user rated both. Their score is the cosine similarity over the
cross join of the two items' ``w`` values, regardless of user.

The cross join is never computed, because the cosine decomposes into one factor per item::

    factor    = sum(w) / sqrt(audience * sum(w * w))      audience: the item's number of users
    score     = factor1 * factor2
    num_pairs = audience1 * audience2 * (pairs of rating rows, one on each item, with the same user)

Since ``abs(factor) <= 1``, an item whose absolute factor is below the score threshold cannot
reach it in any pair, and is pruned before the ratings are paired.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import interest_tenths
from cartloom.functions.numbers import SCORE_STEP, round_score
from cartloom.operators.joins import lookup
from cartloom.operators.overlap import prune_dominated_rows, sum_pair_products
from cartloom.operators.pairs import HOME_COLUMN, GroupMembers
from cartloom.operators.rows import filter_not_null, filter_parsed_not_null
from cartloom.storage.scratch import materialize


@dataclass(frozen=True)
class Thresholds:
    """Exclusive lower bounds on the score and ``num_pairs`` for two items to count as similar."""

    min_score: float = 0.96
    min_pairs: int = 1000


DEFAULT_THRESHOLDS = Thresholds()
# Parsed log columns required to compute similarity.
VISIT_COLUMNS = ("user_id", "item_id", "action_type", "preference")
# Maximum number of items whose statistics are broadcast, regardless of catalog size.
POPULAR_ITEMS = 250_000

_RATING_PAIRS = {"rating_pairs": ("times", "times")}


def extract_item_visits(log: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return access or action log rows that have a user, item and preference, with their interest in ``tenths``."""
    visits = log.select(
        "user_id", "item_id", interest_tenths().alias("tenths"), *extra_cols
    )
    return filter_parsed_not_null(visits, "user_id", "item_id", "tenths")


def aggregate_interest(visits: DataFrame) -> DataFrame:
    """Sum the interest from ``extract_item_visits`` per user and item."""
    return visits.groupBy("user_id", "item_id").agg(F.sum("tenths").alias("tenths"))


def compute_weighted_ratings(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute interest and any ``extra_aggs`` per user and item. Null item ids form one group per user."""
    weighted_rating = (F.sum(interest_tenths()) / 10).alias("weighted_rating")
    return log.groupBy("user_id", "item_id").agg(
        weighted_rating, F.count("*").alias("event_count"), *extra_aggs
    )


def compute_item_factors(visits: DataFrame) -> DataFrame:
    """Compute each item's ``audience`` and ``factor``; the factor is null if all interest in the item is 0."""
    interest = F.col("tenths").cast("double")
    user_count = F.count("*")
    factor = F.try_divide(
        F.sum(interest), F.sqrt(user_count * F.sum(interest * interest))
    )
    return (
        aggregate_interest(visits)
        .groupBy("item_id")
        .agg(user_count.alias("audience"), factor.alias("factor"))
    )


def count_user_item_ratings(ratings: DataFrame) -> DataFrame:
    """Count the ratings per user and item as ``times``, regardless of rating value."""
    return (
        filter_not_null(ratings, "user_id", "item_id")
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("times"))
    )


def count_corated_pairs(rating_counts: DataFrame, is_stored: bool = False) -> DataFrame:
    """Count same-user rating pairs and users per item pair, given the output of ``count_user_item_ratings``.

    Set ``is_stored`` if the input is read directly from a table and does not need to be materialized.
    """
    members = rating_counts.select("user_id", F.col("item_id").alias("item"), "times")
    return (
        GroupMembers(members, ["user_id"], "item", is_stored)
        .gathered_pairs()
        .groupBy(HOME_COLUMN, "item1", "item2")
        .agg(
            F.sum(F.col("times1") * F.col("times2")).alias("pair_count"),
            F.count("*").alias("user_count"),
        )
        .drop(HOME_COLUMN)
    )


def score_pairs(
    visits: DataFrame, ratings: DataFrame, max_broadcast_items: int = POPULAR_ITEMS
) -> DataFrame:
    """Compute ``score`` and ``num_pairs`` for every co-rated pair of visited items with ``item1 < item2``.

    Item statistics make up most of a pair's shuffle size. For the most popular items, which appear in most pairs,
    they are added afterwards by a broadcast join. Only statistics beyond the top ``max_broadcast_items`` are shuffled.
    """
    factors = materialize(compute_item_factors(visits))
    stat_cols = ("audience", "factor")
    broadcast_factors = materialize(
        factors.orderBy(F.desc("audience"), "item_id").limit(max_broadcast_items)
    )
    long_tail_factors = factors.join(broadcast_factors, "item_id", "left_anti")
    shuffle_factors = materialize(
        long_tail_factors.unionByName(
            broadcast_factors.select("item_id"), allowMissingColumns=True
        )
    )
    pairs = sum_pair_products(
        _group_rated_items(shuffle_factors, ratings), _RATING_PAIRS
    )
    for side in (1, 2):
        pairs = pairs.join(
            F.broadcast(broadcast_factors),
            F.col(f"item{side}") == F.col("item_id"),
            "left",
        )
        pairs = pairs.withColumns(
            {f"{name}{side}": F.coalesce(f"{name}{side}", name) for name in stat_cols}
        )
        pairs = pairs.drop(*broadcast_factors.columns)
    return _select_pair_scores(pairs)


def find_similar_pairs(
    visits: DataFrame,
    ratings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    best: int | None = None,
) -> DataFrame:
    """Return the ``score_pairs`` rows that pass both thresholds.

    If ``best`` is set, pairs that cannot rank in the top ``best`` for either item may be pruned.
    This keeps the cost roughly linear even if one user has rated the whole catalog.
    """
    return find_similar_candidate_pairs(
        select_candidate_items(visits, ratings, thresholds), thresholds, best
    )


def select_candidate_items(
    visits: DataFrame, ratings: DataFrame, thresholds: Thresholds
) -> GroupMembers:
    """Select each user's rated items whose ``factor`` can reach the score threshold, with ``audience`` and ``times``."""
    return _group_rated_items(
        compute_item_factors(visits).filter(
            F.abs("factor") > thresholds.min_score - SCORE_STEP
        ),
        ratings,
    )


def find_similar_candidate_pairs(
    candidates: GroupMembers, thresholds: Thresholds, best: int | None = None
) -> DataFrame:
    """Compute the result of ``find_similar_pairs`` from the output of ``select_candidate_items``."""
    min_score = thresholds.min_score
    pairs = sum_pair_products(
        candidates,
        _RATING_PAIRS,
        where=_score() > min_score,
        enough=F.expr("double(rating_pairs) * audience1 * audience2")
        > thresholds.min_pairs,
        anchors=(
            functools.partial(_partner_candidates, best, min_score)
            if best and min_score >= 0
            else None
        ),
    )
    return _select_pair_scores(pairs)


def _group_rated_items(factors: DataFrame, ratings: DataFrame) -> GroupMembers:
    members = (
        lookup(
            filter_not_null(ratings, "user_id", "item_id"), factors, "item_id", "inner"
        )
        .groupBy("user_id", F.col("item_id").alias("item"), "audience", "factor")
        .agg(F.count("*").alias("times"))
    )
    return GroupMembers(members, ["user_id"], "item")


def _score() -> Column:
    return round_score(F.col("factor1") * F.col("factor2"))


def _num_pairs() -> Column:
    """Compute ``num_pairs`` as decimal(38,0), since two popular items in a large shop can overflow a bigint."""
    return (
        F.col("rating_pairs").cast("decimal(38,0)")
        * F.col("audience1")
        * F.col("audience2")
    )


def _select_pair_scores(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "item1", "item2", _score().alias("score"), _num_pairs().alias("num_pairs")
    )


def _partner_candidates(
    best: int, min_score: float, items: DataFrame, users: list[str]
) -> DataFrame:
    """Return the items that can rank in any item's top ``best`` based only on the dominant users' ratings.

    An item dominates one with a smaller id if, against any item, its score and ``num_pairs`` are both
    at least as high and one is guaranteed to be higher. An item dominated more than ``best`` times
    cannot appear in any top list, including that of an item that dominates it.
    """
    pair_count_diffs = [
        F.expr(f"zeroifnull({user}times2) * audience2 - {user}times1 * audience1")
        for user in users
    ]
    min_pair_count_diff = F.array_min(F.array(*pair_count_diffs))
    factor_diff = F.abs("factor2") - F.abs("factor1")
    is_no_worse = (
        (F.signum("factor1") == F.signum("factor2"))
        & (factor_diff >= 0)
        & (min_pair_count_diff >= 0)
    )
    is_strictly_better = (min_pair_count_diff > 0) | (
        factor_diff * min_score > 2 * SCORE_STEP
    )
    return prune_dominated_rows(
        items,
        "item",
        F.expr("item1 < item2") & is_no_worse & is_strictly_better,
        best + 1,
    )
