"""Generate pairs of members that share a group, such as two items rated by the same user.

A group of ``d`` members has about ``d * d / 2`` pairs. Large groups are therefore split into blocks,
and each pair of blocks gets its own join key to balance the load across tasks.
``cartloom.operators.overlap`` builds on this and skips most pairs of the largest groups entirely.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.operators.rows import explode_tuples, filter_not_null
from cartloom.storage.scratch import materialize

LARGE_GROUP_SETTING = "spark.cartloom.pairs.largeGroup"
DEFAULT_LARGE_GROUP = 3000
BLOCK_SIZE = 500
PAIRS_PER_TASK = 10_000_000
# The output of ``gathered_pairs`` is aggregated in task memory.
GATHERED_PAIRS_PER_TASK = 1_000_000
MAX_TASKS = 200_000
# A group is dominant if it accounts for this fraction of all pairs, so there are at most ten.
DOMINANT_SHARE = 0.1
# Partition key for ``gathered_pairs``: the member under which a pair was collected.
HOME_COLUMN = "_home"

_BLOCK_COLUMNS = ("_left_block", "_right_block")


class GroupMembers:
    """Membership rows of one ``group`` and ``member`` each, materialized because pairing reads them repeatedly.

    Set ``is_stored`` to skip materialization when the input is already a projection of a stored table.
    """

    def __init__(
        self,
        members: DataFrame,
        group_cols: Sequence[str],
        member_col: str,
        is_stored: bool = False,
    ):
        self.members = members if is_stored else materialize(members)
        self.group = list(group_cols)
        self.member = member_col

    def pairs(self, condition: Column | None = None) -> DataFrame:
        """Return all member pairs within each group, smaller member first, for the caller to aggregate.

        Every non-group column is returned twice, with the suffixes 1 and 2; ``condition`` may use
        those names to filter pairs as they are generated.
        """
        left, right = (
            add_side_suffix(self.members, side, self.group) for side in (1, 2)
        )
        joined = self._workload.join(left, right, triangle=True)
        if _BLOCK_COLUMNS[0] in joined.columns:
            # Cross-block pairs appear only once, in arbitrary member order.
            is_swapped = (
                F.col(_BLOCK_COLUMNS[0]) != F.col(_BLOCK_COLUMNS[1])
            ) & ~is_ordered_pair(self.member)
            col_pairs = list(
                zip(left.drop(*self.group).columns, right.drop(*self.group).columns)
            )
            col_pairs += [(other, name) for name, other in col_pairs]
            ordered_cols = {
                name: F.when(is_swapped, F.col(other)).otherwise(F.col(name))
                for name, other in col_pairs
            }
            joined = joined.withColumns(ordered_cols)
        return joined.filter(is_ordered_pair(self.member, condition)).drop(
            *_BLOCK_COLUMNS
        )

    def gathered_pairs(self) -> DataFrame:
        """Return the rows of ``pairs``, partitioned by an extra ``HOME_COLUMN`` that depends only on the two members.

        An aggregation or window keyed on ``HOME_COLUMN`` and both members therefore needs no shuffle. Pairs are
        shuffled as arrays, one per group member, which is far more compact than one row per pair.
        The partition key is the member that belongs to fewer groups, so frequent members do not cause skew.
        """
        workload = self._workload
        threshold = large_group(self.members)
        member_cols = [
            self.member,
            *self.members.drop(*self.group, self.member).columns,
        ]
        members = filter_not_null(self.members, *self.group, self.member)
        members = lookup(
            members,
            members.groupBy(self.member).agg(F.count("*").alias("_groups")),
            self.member,
        )
        if workload.largest <= threshold:
            partner_lists = self._partner_lists(members, member_cols)
        else:
            members = materialize(members)
            large_keys = materialize(
                workload.sizes.filter(F.col("_left_size") > threshold).select(
                    *self.group
                )
            )
            small_df, large_df = (
                lookup(members, large_keys, self.group, how)
                for how in ("left_anti", "left_semi")
            )
            partner_lists = self._partner_lists(small_df, member_cols).unionByName(
                self._single_partners(large_df, member_cols)
            )
        num_partitions = get_task_count(
            self.members, workload.pair_count / 2, GATHERED_PAIRS_PER_TASK
        )
        partitioned = partner_lists.repartition(
            num_partitions, HOME_COLUMN
        ).sortWithinPartitions(HOME_COLUMN)
        exploded = partitioned.select(
            "*", F.posexplode(f"_partner_{self.member}").alias("_place", "_partner")
        )

        col_pairs = {
            name: (F.col(f"_own_{name}"), F.col(f"_partner_{name}")[F.col("_place")])
            for name in member_cols[1:]
        }
        col_pairs[self.member] = F.col(HOME_COLUMN), F.col("_partner")
        is_home_first = F.col(HOME_COLUMN) < F.col("_partner")
        output_cols = [
            F.when(is_home_first, col_pairs[name][side - 1])
            .otherwise(col_pairs[name][2 - side])
            .alias(f"{name}{side}")
            for side in (1, 2)
            for name in self.members.drop(*self.group).columns
        ]
        return exploded.filter(F.col(HOME_COLUMN) != F.col("_partner")).select(
            HOME_COLUMN, *self.group, *output_cols
        )

    def dominant(self) -> list:
        """Return the keys of the few large groups that dominate the pair count, largest first."""
        (group_col,), workload = self.group, self._workload
        threshold = max(
            large_group(self.members), math.sqrt(DOMINANT_SHARE * workload.pair_count)
        )
        if workload.largest <= threshold:
            return []
        dominant_groups = workload.sizes.filter(F.col("_left_size") > threshold).select(
            -F.col("_left_size"), group_col
        )
        return [key for _, key in sorted(dominant_groups.collect())]

    def hold_out(self, keys: Sequence, value_cols: Sequence[str]) -> "HeldOut":
        """Split off the groups with the given keys and pivot their values into per-member columns."""
        if not keys:
            return HeldOut(self, self.members.limit(0), [])
        (group_col,), prefixes = self.group, [
            f"held{position}_" for position in range(len(keys))
        ]
        is_held_out = F.col(group_col).isin(*keys)
        pivot_cols = [
            F.max(F.when(F.col(group_col) == key, F.col(value_col))).alias(
                prefix + value_col
            )
            for prefix, key in zip(prefixes, keys)
            for value_col in value_cols
        ]
        pivoted = materialize(
            self.members.filter(is_held_out).groupBy(self.member).agg(*pivot_cols)
        )
        joined = lookup(self.members, pivoted, self.member)
        return HeldOut(
            GroupMembers(joined.filter(~is_held_out), self.group, self.member),
            joined.filter(is_held_out),
            prefixes,
        )

    def _partner_lists(
        self, members: DataFrame, member_cols: Sequence[str]
    ) -> DataFrame:
        """Return each group member with arrays of the members that follow it in ascending frequency order."""
        num_partitions = get_task_count(
            members, self._workload.pair_count, PAIRS_PER_TASK
        )
        grouped = members.repartition(num_partitions, *self.group).groupBy(*self.group)
        sorted_df = grouped.agg(
            F.sort_array(F.collect_list(F.struct("_groups", *member_cols))).alias(
                "_members"
            )
        )
        return self._with_successors(sorted_df, member_cols)

    def _single_partners(
        self, members: DataFrame, member_cols: Sequence[str]
    ) -> DataFrame:
        """Build single-element partner lists with a block join, for groups too large to collect into one row."""
        structs = [
            F.struct(
                *(
                    F.col(f"{name}{side}").alias(name)
                    for name in ("_groups", *member_cols)
                )
            )
            for side in (1, 2)
        ]
        pairs = GroupMembers(members, self.group, self.member).pairs()
        return self._with_successors(
            pairs.withColumn("_members", F.sort_array(F.array(*structs))), member_cols
        )

    def _with_successors(
        self, sorted_df: DataFrame, member_cols: Sequence[str]
    ) -> DataFrame:
        """Emit a row for each element of ``_members`` except the last, with its successors' columns as arrays."""
        arrays = sorted_df.select(
            *self.group, *(F.col("_members")[name].alias(name) for name in member_cols)
        )
        index, size = F.col("_place"), F.size(self.member)
        exploded = arrays.select(
            "*", F.posexplode(self.member).alias("_place", HOME_COLUMN)
        ).filter(index + 1 < size)
        own_cols = [
            F.col(name)[index].alias(f"_own_{name}") for name in member_cols[1:]
        ]
        partner_cols = [
            F.slice(name, index + 2, size - index - 1).alias(f"_partner_{name}")
            for name in member_cols
        ]
        return exploded.select(*self.group, HOME_COLUMN, *own_cols, *partner_cols)

    @functools.cached_property
    def _workload(self) -> "Workload":
        size = F.count("*")
        return Workload(
            self.members.groupBy(*self.group).agg(
                size.alias("_left_size"), size.alias("_right_size")
            )
        )


@dataclass(frozen=True)
class HeldOut:
    """The remaining groups (``rest``) and the membership rows of the held-out groups (``rows``).

    Both have an extra ``prefix + value_col`` column for each held-out group and value column.
    It contains the member's value in that group, or null if the member does not belong to it.
    """

    rest: GroupMembers
    rows: DataFrame
    prefixes: list[str]


def join_within_groups(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    condition: Column,
    workload: "Workload | None" = None,
) -> DataFrame:
    """Join each left row to every right row in the same group that satisfies ``condition``.

    Non-group column names must differ between the sides. Both are read twice, so they should be materialized.
    Passing a precomputed ``workload`` saves one of those reads.
    """
    if workload is None:
        keys_df = left.select(*group_cols, F.lit(True).alias("_is_left")).union(
            right.select(*group_cols, F.lit(False))
        )
        workload = Workload.of(
            keys_df, group_cols, is_left=F.col("_is_left"), is_right=~F.col("_is_left")
        )
    return workload.join(left, right).filter(condition).drop(*_BLOCK_COLUMNS)


def symmetrize_pairs(
    pairs: DataFrame, pair_cols: tuple[str, str], output_cols: tuple[str, str]
) -> DataFrame:
    """Emit each pair in both directions, renaming ``pair_cols`` to ``output_cols``."""
    first, second = map(F.col, pair_cols)
    other_cols = [name for name in pairs.columns if name not in pair_cols]
    return pairs.select(
        explode_tuples(output_cols, [(first, second), (second, first)]), *other_cols
    )


def add_side_suffix(df: DataFrame, side: int, group_cols: Sequence[str]) -> DataFrame:
    """Append ``side`` (1 or 2) to every non-group column name."""
    return df.toDF(
        *(name if name in group_cols else f"{name}{side}" for name in df.columns)
    )


def pair_column_names(names: Sequence[str]) -> list[str]:
    """Return each column name with the pair suffixes 1 and 2."""
    return [f"{name}{side}" for name in names for side in (1, 2)]


def is_ordered_pair(member_col: str, condition: Column | None = None) -> Column:
    """Build a predicate requiring that the smaller member comes first and that ``condition``, if given, holds."""
    is_ordered = F.col(f"{member_col}1") < F.col(f"{member_col}2")
    return is_ordered if condition is None else is_ordered & condition


def large_group(df: DataFrame) -> int:
    """Return the session's maximum group size for pairing without splitting into blocks."""
    return int(df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP)))


def get_task_count(df: DataFrame, pair_count: float, pairs_per_task: int) -> int:
    """Return the number of tasks needed for ``pair_count`` pairs, at least the session's default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, min(math.ceil(pair_count / pairs_per_task), MAX_TASKS))


def get_block_size(df: DataFrame) -> int:
    """Return the target number of members per block when splitting a large group."""
    return min(BLOCK_SIZE, large_group(df))


class Workload:
    """Per-group ``_left_size`` and ``_right_size`` statistics, used to choose a join strategy."""

    def __init__(self, sizes: DataFrame):
        self.group = sizes.columns[:-2]
        self.sizes = sizes.filter("_left_size > 0 AND _right_size > 0")
        self.largest, self.pair_count = self.sizes.selectExpr(
            "zeroifnull(max(greatest(_left_size, _right_size)))",
            "zeroifnull(sum(double(_left_size) * _right_size))",
        ).first()

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], is_left: Column, is_right: Column
    ) -> "Workload":
        """Compute both sides' group sizes in a single pass. A row may belong to either side or both."""
        sizes = F.count_if(is_left).alias("_left_size"), F.count_if(is_right).alias(
            "_right_size"
        )
        return cls(df.groupBy(*group_cols).agg(*sizes))

    def join(
        self, left: DataFrame, right: DataFrame, triangle: bool = False
    ) -> DataFrame:
        """Return all pairs within each group. For self-joins, ``triangle`` joins each pair of blocks only once."""
        join_keys = list(self.group)
        block_size = get_block_size(left)
        if self.largest > large_group(left):
            block_counts = materialize(
                self.sizes.filter(
                    F.greatest("_left_size", "_right_size") > block_size
                ).select(
                    *self.group,
                    F.ceil(F.col("_left_size") / block_size).alias("_left_blocks"),
                    F.ceil(F.col("_right_size") / block_size).alias("_right_blocks"),
                )
            )
            left = self._spread(
                left, block_counts, own="_left_block", other="_right_block"
            )
            right = self._spread(
                right, block_counts, own="_right_block", other="_left_block"
            )
            if triangle:
                left, right = (
                    side.filter("_left_block <= _right_block") for side in (left, right)
                )
            join_keys += _BLOCK_COLUMNS
        # The join's output is far larger than its input, so size partitions by pair count rather than input bytes.
        num_partitions = get_task_count(left, self.pair_count, PAIRS_PER_TASK)
        return left.repartition(num_partitions, *join_keys).join(
            right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )

    def _spread(
        self, df: DataFrame, block_counts: DataFrame, own: str, other: str
    ) -> DataFrame:
        """Hash each row into one block on its own side and replicate it for every block on the other side."""
        own_blocks, other_blocks = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (own, other)
        )
        return lookup(df, block_counts, self.group).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), own_blocks).alias(own),
            F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(other),
        )
