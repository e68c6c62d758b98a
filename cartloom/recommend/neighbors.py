"""Item-item similarity over shared users, and the nearest neighbors and item groups derived from it."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.numbers import SCORE_STEP, round_score
from cartloom.operators.graph import connected_components
from cartloom.operators.joins import lookup, with_totals
from cartloom.operators.overlap import (
    prune_dominated_rows,
    count_overlaps,
    sum_pair_products,
)
from cartloom.operators.pairs import GroupMembers, symmetrize_pairs
from cartloom.operators.ranking import top_k
from cartloom.operators.rows import filter_not_null
from cartloom.recommend.lists import LIST_LENGTH
from cartloom.recommend.similarity import Thresholds, aggregate_interest
from cartloom.sources.ratings import star_ratings
from cartloom.storage.scratch import materialize

AGREEMENT_THRESHOLDS = Thresholds(min_score=0.96, min_pairs=10)

# A difference of this size, multiplied by a weight of this size, is enough to change a rounded score.
_DOMINANCE_MARGIN = (2 * SCORE_STEP) ** 0.5


def find_shared_user_neighbors(
    visits: DataFrame, min_shared: int = 2, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each item's ``k`` nearest neighbors by cosine similarity of interest, given enough shared users."""
    interest = F.col("interest")
    vectors = aggregate_interest(visits).selectExpr(
        "user_id", "item_id AS item", "double(tenths) AS interest", "1 AS one"
    )
    members = with_totals(
        vectors, "item", norm=F.sqrt(F.sum(interest * interest))
    ).filter("norm > 0")
    score = round_score(F.col("product") / (F.col("norm1") * F.col("norm2")))
    sums = {"shared": ("one", "one"), "product": ("interest", "interest")}
    groups = GroupMembers(members, ["user_id"], "item")
    select_anchors = functools.partial(_neighbor_candidates, groups, k)
    pairs = sum_pair_products(
        groups, sums, enough=F.col("shared") >= min_shared, anchors=select_anchors
    ).select(
        "item1", "item2", score.alias("score"), F.col("shared").alias("shared_users")
    )
    neighbors = symmetrize_pairs(
        pairs, ("item1", "item2"), ("item_id", "similar_item_id")
    )
    ranked = top_k(neighbors, ["item_id"], [F.desc("score"), "similar_item_id"], k)
    return ranked.select(
        "item_id", "rank_no", "similar_item_id", "score", "shared_users"
    )


def find_rating_cosine_pairs(
    ratings: DataFrame, thresholds: Thresholds = AGREEMENT_THRESHOLDS
) -> DataFrame:
    """Return item pairs with high cosine similarity over all pairs of star ratings given by the same user.

    Ratings are pre-aggregated to a count, sum and sum of squares per user and item. The pairwise
    sums are products of those aggregates, so repeated ratings generate no extra pairs.
    """
    rating = F.col("rating")
    rating_stats = (
        star_ratings(ratings)
        .groupBy("user_id", F.col("item_id").alias("item"))
        .agg(
            F.count("*").alias("times"),
            F.sum(rating).alias("stars"),
            F.sum(rating * rating).alias("squares"),
        )
    )
    sums = {
        "num_pairs": ("times", "times"),
        "product": ("stars", "stars"),
        "first_squares": ("squares", "times"),
        "second_squares": ("times", "squares"),
    }
    cosine = F.col("product") / (F.sqrt("first_squares") * F.sqrt("second_squares"))
    return (
        sum_pair_products(
            GroupMembers(rating_stats, ["user_id"], "item"),
            sums,
            enough=F.col("num_pairs") > thresholds.min_pairs,
        )
        .select("item1", "item2", round_score(cosine).alias("score"), "num_pairs")
        .filter(F.col("score") > thresholds.min_score)
    )


def build_rated_sets(ratings: DataFrame, key_col: str, min_size: int) -> DataFrame:
    """Return the distinct ``user_id`` and ``item_id`` pairs in ``ratings``, with the set ``size`` per ``key_col``.

    The key is either an item, whose set is its raters, or a user, whose set is the items they rated.
    Keys with sets smaller than ``min_size`` are dropped.
    """
    user_items = (
        filter_not_null(ratings, "user_id", "item_id")
        .select("user_id", "item_id")
        .distinct()
    )
    return with_totals(user_items, key_col, size=F.count("*")).filter(
        F.col("size") >= min_size
    )


def find_item_components(
    ratings: DataFrame, min_shared: int = 3, min_jaccard: float = 0.2
) -> DataFrame:
    """Find the connected components of the item graph; ``group_id`` is a component's smallest item id.

    Two items have an edge if they share at least ``min_shared`` raters and the Jaccard similarity of their
    rater sets is at least ``min_jaccard``. This rules out pairs with very different rater counts.
    """
    size1 = F.col("size1")
    size2 = F.col("size2")
    shared = F.col("shared")
    size_filter = F.least(size1, size2) / F.greatest(size1, size2) >= min_jaccard
    is_edge = (shared >= min_shared) & (
        shared / (size1 + size2 - shared) >= min_jaccard
    )
    raters = build_rated_sets(ratings, "item_id", min_shared)
    edges = materialize(
        count_overlaps(raters, "user_id", "item_id", is_edge, size_filter).select(
            "item_id1", "item_id2"
        )
    )
    degrees = (
        edges.select(F.explode(F.array(*edges.columns)).alias("item_id"))
        .groupBy("item_id")
        .agg(F.count("*").alias("link_count"))
    )
    components = connected_components(edges).toDF("item_id", "group_id")
    return with_totals(components, "group_id", group_size=F.count("*")).join(
        degrees, "item_id"
    )


def _neighbor_candidates(
    groups: GroupMembers, k: int, items: DataFrame, users: list[str]
) -> DataFrame:
    """Return the anchor items: a pair must include one to reach an item's top ``k`` through dominant users alone.

    With item vectors L2-normalized, one item dominates another if its weight for each dominant user is at least
    as high, and it has either a clear margin or the smaller id. It then ranks higher for every other item. This
    requires positive weights: an item dominates no other if one of its regular users has a negative interest,
    and an item with a near-zero or negative weight for a dominant user is compared with all items.
    """

    def normalized_interest(side: str = "") -> Column:
        return F.array(
            *(F.col(f"{user}interest{side}") / F.col(f"norm{side}") for user in users)
        )

    regular_rows = groups.members.filter(~F.col("user_id").isin(groups.dominant()))
    negative_user_rows = lookup(
        regular_rows,
        regular_rows.filter("interest < 0").select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    flagged_items = lookup(
        items,
        negative_user_rows.select("item")
        .distinct()
        .withColumn("is_doubtful", F.lit(True)),
        "item",
    )
    margins = F.zip_with(
        normalized_interest("1"),
        normalized_interest("2"),
        lambda left, right: F.coalesce(right, F.lit(-2)) - left,
    )
    min_margin = F.when(F.col("item2") < F.col("item1"), 0.0).otherwise(
        _DOMINANCE_MARGIN
    )
    candidates = prune_dominated_rows(
        flagged_items,
        "item",
        F.isnull("is_doubtful2") & (F.array_min(margins) >= min_margin),
        k + 1,
    )
    return (
        candidates.select("item")
        .union(
            items.filter(F.array_min(normalized_interest()) < _DOMINANCE_MARGIN).select(
                "item"
            )
        )
        .distinct()
    )
