"""Market basket analysis. A user's *basket* is the set of all items that they ever bought."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import BUY, is_action
from cartloom.operators.joins import lookup, with_totals
from cartloom.operators.overlap import count_overlaps
from cartloom.operators.pairs import GroupMembers
from cartloom.operators.rows import explode_tuples, filter_not_null
from cartloom.storage.scratch import materialize

MIN_BASKETS = 3


def build_baskets(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``item_id`` pairs from purchase events."""
    return (
        filter_not_null(events, "user_id", "item_id")
        .filter(is_action(BUY))
        .select("user_id", "item_id")
        .distinct()
    )


def mine_association_rules(
    events: DataFrame, min_support: int = MIN_BASKETS
) -> DataFrame:
    """Return "buyers of ``item_id`` also bought ``also_item_id``" rules in both directions, with confidence and lift."""
    baskets = build_baskets(events)
    item1, item2 = (F.col(f"item_id{side}") for side in (1, 2))
    support1, support2 = (F.col(f"support{side}") for side in (1, 2))
    directions = explode_tuples(
        ("item_id", "also_item_id", "support", "also_support"),
        [(item1, item2, support1, support2), (item2, item1, support2, support1)],
    )
    basket_count = baskets.agg(F.count_distinct("user_id")).scalar()
    confidence = F.col("both_count") / F.col("support")
    return (
        count_overlaps(
            _filter_frequent_items(baskets, min_support),
            "user_id",
            "item_id",
            F.col("shared") >= min_support,
        )
        .select(directions, F.col("shared").alias("both_count"))
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence / (F.col("also_support") / basket_count),
            }
        )
        .drop("support", "also_support")
    )


def mine_frequent_itemsets(
    events: DataFrame, min_support: int = MIN_BASKETS, max_size: int = 4
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` items that occur in at least ``min_support`` baskets.

    As in Apriori, itemsets grow by one item per pass. Within a basket, two frequent itemsets that differ
    only in their last item form a candidate, which avoids enumerating all of the basket's subsets. Dominant
    (skewed) baskets are counted through flags on their items. They generate candidates only from the
    intersections of ``min_support`` such baskets, every subset of which is frequent.
    """
    baskets = _filter_frequent_items(build_baskets(events), min_support).selectExpr(
        "user_id", "item_id AS last", "1 AS flag"
    )
    groups = GroupMembers(baskets, ["user_id"], "last")
    held_out = groups.hold_out(groups.dominant(), ["flag"])
    occurrences = held_out.rest
    flag_cols = [f"{basket_prefix}flag" for basket_prefix in held_out.prefixes]
    if len(flag_cols) >= min_support:
        intersections = _intersect_baskets(held_out.rows, flag_cols, min_support)
        with_intersections = occurrences.members.withColumn(
            "common_no", F.lit(0)
        ).unionByName(intersections)
        occurrences = GroupMembers(with_intersections, ["user_id", "common_no"], "last")
    basket_keys = occurrences.group
    regular_count = (
        F.count_if(F.col("common_no") == 0)
        if "common_no" in basket_keys
        else F.count("*")
    )
    prefix_cols, itemsets = [], []
    for size in range(2, max_size + 1):
        candidates = occurrences.pairs().select(
            *basket_keys,
            *prefix_cols,
            F.col("last1").alias(f"item{size - 1}"),
            F.col("last2").alias("last"),
            *(
                (F.col(f"{flag}1") * F.col(f"{flag}2")).alias(flag)
                for flag in flag_cols
            ),
        )
        prefix_cols = [*prefix_cols, f"item{size - 1}"]
        item_cols = [*prefix_cols, "last"]
        basket_count = sum(map(F.zeroifnull, flag_cols), regular_count).alias(
            "basket_count"
        )
        frequent = (
            candidates.groupBy(*item_cols, *flag_cols)
            .agg(basket_count)
            .filter(F.col("basket_count") >= min_support)
        )
        if size < max_size:
            frequent = materialize(frequent)
            frequent_candidates = lookup(
                candidates, frequent.select(*item_cols), item_cols, "left_semi"
            )
            occurrences = GroupMembers(
                frequent_candidates, [*basket_keys, *prefix_cols], "last"
            )
        itemsets.append(
            frequent.select(
                F.array(*item_cols).alias("item_ids"),
                F.lit(size).alias("set_size"),
                "basket_count",
            )
        )
    return reduce(DataFrame.union, itemsets)


def _intersect_baskets(df: DataFrame, flag_cols: list[str], size: int) -> DataFrame:
    """Return the items common to each combination of ``size`` flagged baskets, numbered from 1 as ``common_no``."""
    conditions = [
        F.isnotnull(sum(map(F.col, combination)))
        for combination in itertools.combinations(flag_cols, size)
    ]
    items = df.withColumn("user_id", F.lit(0)).distinct()
    return (
        items.select(
            "*", explode_tuples(("common_no", "is_in"), enumerate(conditions, 1))
        )
        .filter("is_in")
        .drop("is_in")
    )


def _filter_frequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """Keep items that occur in at least ``min_support`` baskets, adding their basket count as ``support``."""
    return with_totals(baskets, "item_id", support=F.count("*")).filter(
        F.col("support") >= min_support
    )
