"""An item-based nearest-neighbor recommender trained on item co-occurrence within sessions.

Each pair of items in a session is weighted by the user's interaction strength with both items.
An item's *affinity* to another is that pair's share of the item's total pair weight, with shrinkage based on
support: it is nearly unchanged if many more users support it than expected by chance, and heavily reduced otherwise.
No pairs are pruned, and an item's affinities sum to at most 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.actions import weight_tenths
from cartloom.functions.numbers import SCORE_STEP, round_score
from cartloom.functions.times import time_bucket
from cartloom.operators.joins import shuffled_lookup
from cartloom.operators.pairs import GroupMembers, symmetrize_pairs, large_group
from cartloom.operators.ranking import with_row_number, top_k
from cartloom.operators.sequences import SESSION_GAP, sessionize
from cartloom.recommend.lists import LIST_LENGTH
from cartloom.session import run_concurrently
from cartloom.storage.scratch import materialize, temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

RELATED_ITEMS = Table(
    "recommenderRelatedItems", "item_id bigint, related_item_id bigint, affinity double"
)
POPULAR_ITEMS = Table("recommenderPopularItems", "item_id bigint, place bigint")
RECOMMENDATIONS = Table(
    "learnedRecommendations",
    "user_id bigint, rank_no int, item_id bigint, score double",
)

# Number of related items per page of an item's neighbor list.
PAGE_SIZE = 32

_PAIR = ("item_id", "related_item_id")


def build_user_histories(actions_df: DataFrame) -> DataFrame:
    """Compute an integer ``strength`` per user and item from the log-scaled sum of action weights."""
    strength = F.ceil(10 * F.log1p(F.sum(weight_tenths()) / 10)).alias("strength")
    return actions_df.groupBy("user_id", "item_id").agg(strength)


def get_session_items(
    actions_df: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return the distinct items per user session. A session ends after more than ``gap_seconds`` of inactivity."""
    bucketed_df = actions_df.withColumn("slot", time_bucket("event_time", gap_seconds))
    bucket_bounds_df = bucketed_df.groupBy("user_id", "slot").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    sessionized_df = shuffled_lookup(
        bucketed_df,
        sessionize(bucket_bounds_df, gap_seconds),
        ["user_id", "slot"],
        "inner",
    )
    return sessionized_df.select("user_id", "session_no", "item_id").distinct()


def train(
    history_df: DataFrame, session_items_df: DataFrame, warehouse: Warehouse
) -> None:
    """Compute and save the item affinities and the item popularity ranking."""
    popularity_df = history_df.groupBy("item_id").agg(
        F.sum("strength").alias("strength")
    )
    with temporary_results(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                RELATED_ITEMS, _compute_item_affinities(history_df, session_items_df)
            ),
            lambda: warehouse.replace(
                POPULAR_ITEMS,
                with_row_number(
                    popularity_df, [F.desc("strength"), "item_id"], "place"
                ),
            ),
        )


def recommend(
    history_df: DataFrame, warehouse: Warehouse, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` unseen items per user using the saved model.

    An item's score is the sum of affinity times strength over the items in the user's history.
    Short lists are padded with popular items, scored by their negated popularity rank.
    """
    scored_df = _score_candidates(history_df, warehouse.read(RELATED_ITEMS), k)
    unseen_df = (
        scored_df.unionByName(
            _get_popular_fallbacks(history_df, warehouse.read(POPULAR_ITEMS), k)
        )
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"))
        .join(history_df.hint("merge"), ["user_id", "item_id"], "left_anti")
    )
    return top_k(unseen_df, ["user_id"], [F.desc("score"), "item_id"], k).select(
        *RECOMMENDATIONS.columns
    )


def _compute_item_affinities(
    history_df: DataFrame, session_items_df: DataFrame
) -> DataFrame:
    """Compute each pair's share of its first item's weight, times ``support / (support + expected_support + 1)``.

    Support counts distinct users, not sessions. Expected support is what the pair would have if items
    were paired at random. The added 1 caps the shrinkage factor at 0.5 for a pair with only one user.
    """
    members_df = shuffled_lookup(
        session_items_df, history_df, ["user_id", "item_id"], "inner"
    )
    cooccurrences_df = (
        GroupMembers(members_df, ["user_id", "session_no"], "item_id")
        .pairs()
        .drop("session_no")
        .distinct()
    )
    pairs_df = cooccurrences_df.groupBy("item_id1", "item_id2").agg(
        F.count("*").alias("support"),
        F.sum(F.col("strength1") * F.col("strength2")).alias("weight"),
    )
    edges_df = symmetrize_pairs(materialize(pairs_df), ("item_id1", "item_id2"), _PAIR)
    totals_df = materialize(
        edges_df.groupBy("item_id").agg(
            F.sum("support").alias("item_support"), F.sum("weight").alias("item_weight")
        )
    )
    total_support = totals_df.agg(F.sum("item_support")).first()[0] or 1
    related_totals_df = totals_df.selectExpr(
        "item_id AS related_item_id", "item_support AS related_support"
    )
    expected_support = F.col("item_support") / total_support * F.col("related_support")
    affinity = (
        F.col("weight")
        / F.col("item_weight")
        * F.col("support")
        / (F.col("support") + expected_support + 1)
    )
    joined_df = shuffled_lookup(
        shuffled_lookup(edges_df, totals_df, "item_id", "inner"),
        related_totals_df,
        "related_item_id",
        "inner",
    )
    return joined_df.select(*_PAIR, affinity.alias("affinity"))


def _score_candidates(
    history_df: DataFrame, related_df: DataFrame, k: int
) -> DataFrame:
    """Return scored candidates per user that include the top ``k`` unseen items with their exact scores.

    A popular item is related to much of the catalog, so this avoids scanning its full neighbor list for every user.
    The first pages of a user's lists give a score threshold (``bar``) that ``k`` unseen items reach. If an item could
    reach it from the unread pages alone, a second pass reads deep enough to rule that out. The few candidates that
    can still reach the threshold are then looked up in the unread pages to complete their scores.
    """
    ranked_df = with_row_number(
        related_df, [F.desc("affinity"), "related_item_id"], "place", ["item_id"]
    )
    pages_df = materialize(
        ranked_df.groupBy(
            "item_id", F.floor((F.col("place") - 1) / PAGE_SIZE).alias("page")
        ).agg(
            F.collect_list(F.struct("related_item_id", "affinity")).alias("entries"),
            F.max("affinity").alias("top"),
        )
    )
    # Maximum remaining affinity after reading 1, 2, 4, ... pages.
    upper_bounds = F.sort_array(F.collect_list("top"), asc=False).alias("tops")
    lists_df = shuffled_lookup(
        history_df,
        pages_df.filter(F.bit_count("page") == 1).groupBy("item_id").agg(upper_bounds),
        "item_id",
    )

    first_pass_df = _truncate_lists(lists_df, F.lit(0))
    initial_candidates_df = _generate_candidates(first_pass_df, pages_df, k)
    with_threshold_df = shuffled_lookup(
        first_pass_df,
        initial_candidates_df.groupBy("user_id").agg(F.max("bar").alias("bar")),
        "user_id",
    )
    is_deep_enough = (F.col("slack") == 0) | (F.col("slack") < F.zeroifnull("bar"))
    with_threshold_df = materialize(
        with_threshold_df.filter(~is_deep_enough | (F.col("unread") > 0))
    )
    # Cap the total contribution of unread pages at half the threshold, which leaves few candidates to look up.
    per_list_budget = F.zeroifnull("bar") / (2 * F.greatest("cut_count", F.lit(1)))
    second_pass_df = _truncate_lists(
        with_threshold_df.filter(~is_deep_enough),
        F.size(
            F.filter("tops", lambda bound: F.col("strength") * bound >= per_list_budget)
        ),
    )
    retained_candidates_df = shuffled_lookup(
        initial_candidates_df,
        second_pass_df.select("user_id").distinct(),
        "user_id",
        "left_anti",
    )
    candidates_df = retained_candidates_df.union(
        _generate_candidates(second_pass_df, pages_df, k)
    )

    truncated_df = (
        with_threshold_df.filter(is_deep_enough)
        .select(second_pass_df.columns)
        .union(second_pass_df)
        .filter("unread > 0")
    )
    tail_entries_df = pages_df.filter("page > 0").select(
        "item_id", "page", F.inline("entries")
    )
    matched_df = shuffled_lookup(
        shuffled_lookup(candidates_df, truncated_df, "user_id", "inner"),
        tail_entries_df,
        _PAIR,
        "inner",
    )
    tail_scores_df = matched_df.filter("page >= depth").selectExpr(
        "user_id", "related_item_id", "strength * affinity AS score"
    )
    return (
        tail_scores_df.union(candidates_df.select(tail_scores_df.columns))
        .groupBy("user_id", F.col("related_item_id").alias("item_id"))
        .agg(round_score(F.sum("score")).alias("score"))
    )


def _truncate_lists(lists_df: DataFrame, log2_depth: Column) -> DataFrame:
    """Truncate each user's neighbor lists to a ``depth`` of ``2 ** log2_depth`` pages.

    ``unread`` is an upper bound on what the rest of a list can add to any score; ``slack`` is its sum per user.
    """
    log2_depth = F.greatest(log2_depth, F.lit(0))
    depth = F.pow(F.lit(2), log2_depth).cast("bigint").alias("depth")
    unread_bound = (F.col("strength") * F.zeroifnull(F.get("tops", log2_depth))).alias(
        "unread"
    )
    truncated_df = materialize(
        lists_df.select("user_id", "item_id", "strength", "tops", depth, unread_bound)
    )
    totals_df = truncated_df.groupBy("user_id").agg(
        F.sum("unread").alias("slack"),
        F.count_if(F.col("unread") > 0).alias("cut_count"),
        F.ceil(F.sum("depth") / large_group(lists_df)).alias("lanes"),
    )
    return materialize(shuffled_lookup(truncated_df, totals_df, "user_id", "inner"))


def _generate_candidates(lists_df: DataFrame, pages_df: DataFrame, k: int) -> DataFrame:
    """Return unseen items in the scanned pages that could be in a user's top ``k``, with their partial ``score``.

    Pages are joined to users before being exploded. To limit skew, users with many pages are salted by
    related item into buckets (``lane``), each with its own score threshold (``bar``).
    """
    page_keys_df = lists_df.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.col("depth") - 1))
    )
    user_pages_df = shuffled_lookup(
        page_keys_df, pages_df, ["item_id", "page"], "inner"
    ).select(*lists_df.columns, "entries")
    # A null affinity marks an item that is already in the user's history.
    seen_marker = F.struct(
        F.col("item_id").alias("related_item_id"),
        F.lit(None).cast("double").alias("affinity"),
    )
    singletons = F.transform("entries", lambda entry: F.array(entry))
    chunks = F.when(F.col("lanes") > 1, singletons).otherwise(F.array("entries"))
    scores_df = (
        user_pages_df.union(lists_df.withColumn("entries", F.array(seen_marker)))
        .withColumn("entries", F.explode(chunks))
        .withColumn(
            "lane", F.pmod(F.xxhash64(F.col("entries")[0]["related_item_id"]), "lanes")
        )
        .repartition("user_id", "lane")
        .select("user_id", "lane", "strength", "unread", "slack", F.inline("entries"))
        .groupBy("user_id", "lane", "related_item_id")
        .agg(
            F.sum(F.col("strength") * F.col("affinity")).alias("score"),
            (F.max("slack") - F.sum("unread")).alias("hope"),
            F.every(F.col("affinity").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    # Rows ranked before the k-th have a null threshold and are always kept.
    running_window = (
        Window.partitionBy("user_id", "lane")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_threshold_df = scores_df.withColumn(
        "bar", F.nth_value("score", k).over(running_window) - 2 * SCORE_STEP
    )
    candidates_df = with_threshold_df.filter("bar IS NULL OR score + hope >= bar")
    return materialize(
        candidates_df.select("user_id", "related_item_id", "score", "bar")
    )


def _get_popular_fallbacks(
    history_df: DataFrame, popular_df: DataFrame, k: int
) -> DataFrame:
    """Return a small candidate set per user that includes their ``k`` most popular unseen items.

    Each such item is either in the overall top ``k`` or at most ``k`` ranks below an item in the
    user's history, and its rank never exceeds ``k`` plus the user's item count.
    """
    user_counts_df = history_df.groupBy("user_id").agg(F.count("*").alias("item_count"))
    seen_df = shuffled_lookup(
        shuffled_lookup(history_df, popular_df, "item_id", "inner"),
        user_counts_df,
        "user_id",
        "inner",
    )
    offsets_df = seen_df.filter(F.col("place") < F.col("item_count") + k).select(
        "user_id", "place"
    )
    offsets_df = offsets_df.union(user_counts_df.select("user_id", F.lit(0)))
    ranks_df = offsets_df.withColumn(
        "place", F.explode(F.sequence(F.col("place") + 1, F.col("place") + k))
    )
    score = (-F.col("place")).cast("double")
    return shuffled_lookup(ranks_df, popular_df, "place", "inner").select(
        "user_id", "item_id", score.alias("score")
    )
