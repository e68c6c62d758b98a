"""Count the matches of an inequality join without generating the pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.ranking import with_running_totals


def count_dominating_points(
    points: DataFrame,
    probes: DataFrame,
    real_col: str,
    int_bounds: Mapping[str, int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the points in each probe's group that exceed it in ``real_col`` and every ``int_bounds`` column.

    ``int_bounds`` maps each integer column to its maximum value; the minimum is 0. Counts are grouped
    by the remaining probe columns and returned with them as ``count``. Zero counts are omitted.

    An integer comparison is decided by the most significant differing bit. Each row is replicated
    once per bit that could decide it, keyed by the bit prefix that a matching point and probe share.
    Within each key only ``real_col`` is left to compare, which is done with a running count.
    """
    label_cols = [
        name
        for name in probes.columns
        if name not in (real_col, *int_bounds, *group_cols)
    ]
    flagged_points = points.select(
        *group_cols, real_col, *int_bounds, F.lit(1).alias("_is_point")
    )
    df = probes.withColumn("_is_point", F.lit(0)).unionByName(
        flagged_points, allowMissingColumns=True
    )
    for name, max_value in int_bounds.items():
        df = (
            df.withColumn(
                "_bit", F.explode(F.lit(list(range(max(max_value.bit_length(), 1)))))
            )
            .filter(F.getbit(name, "_bit") == F.col("_is_point"))
            .withColumn(name, F.expr(f"shiftleft(shiftright({name}, _bit) | 1, _bit)"))
            .drop("_bit")
        )
    counts = with_running_totals(
        df,
        [F.desc(real_col), "_is_point"],
        {"count": F.col("_is_point")},
        [*group_cols, *int_bounds],
    )
    return (
        counts.filter("_is_point = 0 AND count > 0")
        .groupBy(*label_cols)
        .agg(F.sum("count").alias("count"))
    )
