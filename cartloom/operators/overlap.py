"""Exact pairwise sums over shared groups, without generating every pair in a dominant group.

A single bot account that rates the whole catalog produces more item pairs than all other users combined.
Its values are instead pivoted into columns on the items. A pair that also co-occurs in a regular
group gets the bot's contribution from those columns. Pairs that co-occur nowhere else are
generated only if they could qualify on the bot's contribution alone.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.operators.pairs import (
    HOME_COLUMN,
    GroupMembers,
    add_side_suffix,
    get_block_size,
    is_ordered_pair,
    large_group,
    pair_column_names,
    join_within_groups,
)
from cartloom.storage.scratch import materialize

# Maps each output column to the value columns to multiply, from the first and second member respectively.
SumSpecs = Mapping[str, tuple[str, str]]


def sum_pair_products(
    groups: GroupMembers,
    sum_specs: SumSpecs,
    where: Column | None = None,
    enough: Column | None = None,
    anchors: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Sum the products of each member pair's values over their shared groups, with the smaller member first.

    Member columns not referenced in ``sum_specs`` must be constant across a member's groups.
    They are returned with the suffixes 1 and 2, and ``where`` may filter on them.

    ``enough`` is a threshold predicate on the sums. If it holds for a pair, it must also hold for
    at least one member paired with itself, as any lower bound on a count or dot product does.
    Only those members anchor pairs within dominant groups. If there are many, a caller that needs only
    some pairs can select others via the ``anchors`` callback, which receives the held-out members and prefixes.
    """
    value_cols = sorted(
        {value_col for factors in sum_specs.values() for value_col in factors}
    )
    (group,), member = groups.group, groups.member
    attribute_cols = pair_column_names(
        groups.members.drop(group, member, *value_cols).columns
    )
    held_out = groups.hold_out([] if enough is None else groups.dominant(), value_cols)
    # Skip array batching if ``where`` can drop pairs before the shuffle, or if held-out groups add one row per pair.
    use_gathered = where is None and not held_out.prefixes
    pairs = (
        groups.gathered_pairs() if use_gathered else held_out.rest.pairs(where)
    ).withColumns(_pair_products(sum_specs))
    key_cols = (
        [HOME_COLUMN, *pair_column_names([member])]
        if use_gathered
        else pair_column_names([member])
    )
    aggregates = {name: F.sum(name) for name in sum_specs}

    if held_out.prefixes:
        held_out_df = materialize(held_out.rows)
        held_out_sums = _sum_group_products(sum_specs, held_out.prefixes)
        held_out_members = held_out_df.drop(group).distinct()
        self_pair_cols = {
            f"{name}{side}": F.col(name)
            for name in held_out_members.columns
            for side in (1, 2)
        }
        anchor_df = (
            held_out_members.withColumns(self_pair_cols)
            .withColumns(held_out_sums)
            .filter(enough)
        )
        if anchors and anchor_df.count() > large_group(held_out_df):
            anchor_df = anchors(held_out_members, held_out.prefixes)
        candidates = _anchored_pairs(
            held_out_df, anchor_df.select(member), group, member, where
        )
        qualifying_pairs = (
            candidates.withColumns(held_out_sums)
            .filter(enough)
            .withColumns(dict.fromkeys(sum_specs, F.lit(0)))
        )
        pairs = pairs.unionByName(qualifying_pairs)
        aggregates = {
            name: expr + F.max(held_out_sums[name]) for name, expr in aggregates.items()
        }

    aggregates = {name: F.first(name) for name in attribute_cols} | aggregates
    pair_sums = pairs.groupBy(*key_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return pair_sums if enough is None else pair_sums.filter(enough)


def count_overlaps(
    members: DataFrame,
    group: str,
    member: str,
    enough: Column,
    where: Column | None = None,
) -> DataFrame:
    """Count the groups each member pair has in common, as ``shared``. See ``sum_pair_products``."""
    groups = GroupMembers(members.withColumn("one", F.lit(1)), [group], member)
    return sum_pair_products(groups, {"shared": ("one", "one")}, where, enough)


def count_candidate_overlaps(
    candidates: DataFrame, members: DataFrame, group: str, member: str
) -> DataFrame:
    """Count exactly how many groups each candidate pair has in common, as ``shared``.

    ``candidates`` contains both members and their group counts, ``size1`` and ``size2``. Only the
    member with fewer groups is expanded, so a very frequent member adds no extra cost.
    """
    first = F.col(f"{member}1")
    second = F.col(f"{member}2")
    first_is_smaller = F.col("size1") <= F.col("size2")
    pair_cols = pair_column_names([member, "size"])
    memberships = members.select(group, member)
    smaller_side = candidates.select(
        *pair_cols, F.when(first_is_smaller, first).otherwise(second).alias(member)
    )
    probes = lookup(smaller_side, memberships, member, "inner")
    probes = probes.withColumn(
        member, F.when(first_is_smaller, second).otherwise(first)
    )
    return (
        lookup(probes, memberships, [group, member], "left_semi")
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
    )


def prune_dominated_rows(
    rows: DataFrame, key: str, is_dominated: Column, k: int
) -> DataFrame:
    """Drop rows dominated by at least ``k`` others; ``is_dominated`` tests the first row of a pair.

    Rows are compared within block-sized hash buckets, and the remaining rows are rehashed while their
    count keeps falling substantially. Some dominated rows may remain, but no other row is ever dropped.
    """
    rows = materialize(rows)
    row_count = rows.count()
    bucket_size = get_block_size(rows)
    for salt in itertools.count():
        bucket = F.pmod(
            F.xxhash64(F.lit(salt), key),
            F.lit(max(math.ceil(row_count / bucket_size), 1)),
        )
        left, right = (
            add_side_suffix(rows.withColumn("heat", bucket), side, ["heat"])
            for side in (1, 2)
        )
        dominated_pairs = join_within_groups(left, right, ["heat"], is_dominated)
        dominated_keys = (
            dominated_pairs.groupBy(F.col(f"{key}1").alias(key))
            .count()
            .filter(F.col("count") >= k)
        )
        rows = materialize(rows.join(dominated_keys, key, "left_anti"))
        previous_count = row_count
        row_count = rows.count()
        if row_count <= bucket_size or row_count > 0.75 * previous_count:
            return rows


def _pair_products(sum_specs: SumSpecs, prefix: str = "") -> dict[str, Column]:
    return {
        name: F.col(f"{prefix}{first}1") * F.col(f"{prefix}{second}2")
        for name, (first, second) in sum_specs.items()
    }


def _sum_group_products(
    sum_specs: SumSpecs, prefixes: Sequence[str]
) -> dict[str, Column]:
    group_products = [_pair_products(sum_specs, prefix) for prefix in prefixes]
    return {
        name: sum(F.zeroifnull(products[name]) for products in group_products)
        for name in sum_specs
    }


def _anchored_pairs(
    rows: DataFrame, anchors: DataFrame, group: str, member: str, where: Column | None
) -> DataFrame:
    """Return the pairs within each group in which at least one member is an anchor."""
    flagged_df = materialize(
        lookup(rows, anchors.withColumn("_is_anchor", F.lit(True)), member)
    )
    anchor_df, non_anchor_df = (
        flagged_df.filter(cond).drop("_is_anchor")
        for cond in ("_is_anchor", "_is_anchor IS NULL")
    )
    anchor_first, anchor_second = (
        join_within_groups(
            add_side_suffix(left, 1, [group]),
            add_side_suffix(right, 2, [group]),
            [group],
            is_ordered_pair(member, where),
        )
        for left, right in ((anchor_df, rows), (non_anchor_df, anchor_df))
    )
    return anchor_first.unionByName(anchor_second)
