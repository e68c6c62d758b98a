"""Build top-k recommendation lists from similar item pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.operators.pairs import symmetrize_pairs
from cartloom.operators.ranking import ranked_columns, ranked_list, top_k
from cartloom.recommend.census import SimilarPairCounter
from cartloom.recommend.similarity import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    aggregate_interest,
    find_similar_pairs,
)
from cartloom.session import run_concurrently
from cartloom.storage.scratch import materialize

LIST_LENGTH = 4


def get_top_partners(
    visits: DataFrame,
    ratings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    symmetric: bool = False,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` partners of each ``item_id`` as ``similar_item_id``, ranked by ``rank_no``.

    A similar pair counts for its smaller id only, unless ``symmetric`` is set. Partners rank by
    score, then by ``num_pairs``, then by smaller id, so the result is independent of input order.
    """
    return _rank_partners(
        find_similar_pairs(visits, ratings, thresholds, best=k), symmetric, k
    )


def build_partner_lists(partners: DataFrame) -> DataFrame:
    """Collect the output of ``get_top_partners`` into one ranked ``partners`` array per item."""
    return partners.groupBy("item_id").agg(
        ranked_list("similar_item_id").alias("partners")
    )


def diff_partner_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the items whose partner lists differ, even if only in order, with both lists and the change type."""
    old = F.col("old_partners")
    new = F.col("new_partners")
    joined = old_lists.toDF("item_id", "old_partners").join(
        new_lists.toDF("item_id", "new_partners"), "item_id", "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "item_id",
        F.coalesce(old, F.array()).alias("old_partners"),
        F.coalesce(new, F.array()).alias("new_partners"),
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
    )


def diff_lists_excluding_users(
    users: DataFrame,
    visits: DataFrame,
    ratings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the partner list changes caused by excluding these users' visits. Their ratings are kept."""
    all_interest = materialize(aggregate_interest(visits))
    remaining_interest = lookup(
        all_interest, users.select("user_id"), "user_id", "left_anti"
    )
    before, after = run_concurrently(
        visits.sparkSession,
        lambda: build_partner_lists(
            get_top_partners(all_interest, ratings, thresholds)
        ),
        lambda: build_partner_lists(
            get_top_partners(remaining_interest, ratings, thresholds)
        ),
    )
    return diff_partner_lists(before, after)


def build_partner_table(
    visits: DataFrame, ratings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Pivot each item's top partners into columns, with its best score and total partner count."""
    counter = SimilarPairCounter(visits, ratings, [thresholds], best=LIST_LENGTH)
    top_partners = (
        _rank_partners(counter.pairs)
        .groupBy("item_id")
        .agg(*_list_columns(), F.max("score").alias("best_score"))
    )
    return top_partners.join(
        counter.partner_counts().select("item_id", "partner_count"), "item_id"
    )


def event_recommendations(
    visits: DataFrame, ratings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the ``user_id`` and top partners (``item1`` to ``item4``) for each visit to an item with partners.

    ``visits`` is read twice, so it should be materialized.
    """
    partner_lists = (
        get_top_partners(visits, ratings, thresholds)
        .groupBy("item_id")
        .agg(*_list_columns())
    )
    return lookup(
        visits.select("user_id", "item_id"), partner_lists, "item_id", "inner"
    ).drop("item_id")


def fill_lists_with_popular_items(
    partners: DataFrame, popular: DataFrame, items: DataFrame
) -> DataFrame:
    """Build a list for every catalog item: its top partners in the catalog, then its category's ``popular`` items.

    ``popular`` should rank ``LIST_LENGTH + 1`` items per category, since an item is never recommended for itself.
    """
    catalog = items.select("item_id", "category")
    catalog_ids = catalog.select(F.col("item_id").alias("similar_item_id"))
    valid_partners = lookup(
        partners.join(catalog, "item_id", "left_semi"),
        catalog_ids,
        "similar_item_id",
        "left_semi",
    )
    fallbacks = lookup(
        catalog,
        popular.withColumnRenamed("item_id", "similar_item_id"),
        "category",
        "inner",
    )
    pair_keys = ["item_id", "similar_item_id"]
    candidates = (
        valid_partners.select(*pair_keys, F.col("rank_no").alias("place"))
        .union(
            fallbacks.filter("item_id != similar_item_id").select(
                *pair_keys, F.col("rank_no") + LIST_LENGTH
            )
        )
        .groupBy(*pair_keys)
        .agg(F.min("place").alias("place"))
    )
    basis = F.when(F.col("place") <= LIST_LENGTH, "similarity").otherwise("category")
    ranked = top_k(candidates, ["item_id"], ["place"], LIST_LENGTH)
    return ranked.select("item_id", "rank_no", "similar_item_id", basis.alias("basis"))


def generate_candidates(visits: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the partners of each user's visited items with their highest ``score``, excluding visited items."""
    visited = visits.select("user_id", "item_id")
    return (
        lookup(visited, partners, "item_id", "inner")
        .groupBy("user_id", F.col("similar_item_id").alias("item_id"))
        .agg(F.max("score").alias("score"))
        .join(visited, ["user_id", "item_id"], "left_anti")
    )


def build_user_recommendations(candidates: DataFrame) -> DataFrame:
    """Return one row per user, with their top-scoring candidates as ``item1`` to ``item4``."""
    top_candidates = top_k(
        candidates, ["user_id"], [F.desc("score"), "item_id"], LIST_LENGTH
    )
    return top_candidates.groupBy("user_id").agg(*_list_columns("item_id"))


def _rank_partners(
    pairs: DataFrame, symmetric: bool = False, k: int = LIST_LENGTH
) -> DataFrame:
    pair_cols = ("item1", "item2")
    output_cols = ("item_id", "similar_item_id")
    partners = (
        symmetrize_pairs(pairs, pair_cols, output_cols)
        if symmetric
        else pairs.withColumnsRenamed(dict(zip(pair_cols, output_cols)))
    )
    ranked = top_k(
        partners,
        ["item_id"],
        [F.desc("score"), F.desc("num_pairs"), "similar_item_id"],
        k,
    )
    return ranked.select("item_id", "rank_no", "similar_item_id", "score", "num_pairs")


def _list_columns(item_col: str = "similar_item_id") -> list[Column]:
    return ranked_columns(item_col, "item", LIST_LENGTH)
