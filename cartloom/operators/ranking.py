"""Ranks and running totals that avoid sorting an entire table or group in a single task."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.storage.scratch import materialize


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark applies a window group limit before the shuffle, so each task shuffles
    at most ``k`` rows even for the largest group.
    """
    rank_no = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= k)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``version_cols``, with nulls sorting lowest."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*version_cols, *other_cols)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def ranked_columns(value_col: str, prefix: str, k: int) -> list[Column]:
    """Build aggregates that pivot a group's ``top_k`` rows into columns, with null for missing ranks."""
    return [
        F.max(F.when(F.col("rank_no") == rank_no, F.col(value_col))).alias(
            f"{prefix}{rank_no}"
        )
        for rank_no in range(1, k + 1)
    ]


def ranked_list(value_col: str) -> Column:
    """Build an aggregate that collects a group's ``top_k`` values into an array in rank order."""
    return F.sort_array(F.collect_list(F.struct("rank_no", value_col)))[value_col]


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of each amount within its group, including the current row.

    Rows are range-partitioned and summed in parallel, with each partition offset by the totals of
    the preceding ones. The partitions are materialized because Spark resamples their boundaries
    on every evaluation. Tie order is nondeterministic. Amounts must be non-null integers.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_sums = {f"_{name}_before": F.sum(amount) for name, amount in amounts.items()}
    offset_df = (
        _add_group_offsets(partitioned, group_cols, range_sums)
        if group_cols
        else _add_global_offsets(partitioned, range_sums)
    )
    window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.zeroifnull(f"_{name}_before") + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return offset_df.withColumns(totals).drop("_range", *range_sums)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group as a bigint column."""
    return with_running_totals(df, order_by, {output_col: F.lit(1)}, group_cols)


def _add_global_offsets(df: DataFrame, range_sums: Mapping[str, Column]) -> DataFrame:
    """Add the totals of all preceding range partitions. Collects one row per shuffle partition to the driver."""
    sums = df.groupBy("_range").agg(
        *(total.alias(name) for name, total in range_sums.items())
    )
    by_range = {row["_range"]: row for row in sums.collect()}
    for name in range_sums:
        preceding_sums = [
            by_range[index][name] if index in by_range else 0
            for index in range(max(by_range, default=0))
        ]
        offsets_sql = ", ".join(
            f"{offset}L" for offset in itertools.accumulate(preceding_sums, initial=0)
        )
        df = df.withColumn(name, F.expr(f"array({offsets_sql})[_range]"))
    return df


def _add_group_offsets(
    df: DataFrame, group_cols: Sequence[str], range_sums: Mapping[str, Column]
) -> DataFrame:
    """Add each group's totals from preceding range partitions.

    Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = df.groupBy(*group_cols, "_range").agg(
        *(F.sum(total).over(window).alias(name) for name, total in range_sums.items())
    )
    return lookup(
        df,
        F.broadcast(offsets.dropna(subset=list(range_sums))),
        [*group_cols, "_range"],
    )
