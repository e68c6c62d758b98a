"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on identically named key columns using null-safe equality.

    No broadcast is forced: Spark broadcasts the lookup table if its size is under the
    session's threshold, and otherwise shuffles both sides and splits skewed partitions.

    Spark splits them only if the join has its own shuffle on both sides and no downstream step
    relies on their partitioning. Null-safe equality ensures both, because it partitions by
    expressions that differ from the plain key of an aggregation before or after the join.
    """
    aliases = {
        name: f"_{name}_key"
        for name in ([join_key] if isinstance(join_key, str) else join_key)
    }
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def shuffled_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join so that neither side is broadcast.

    Spark estimates a side's size from its compressed source files, even if each row has since been
    exploded into hundreds. Broadcasting an underestimated side can cause an out-of-memory error.
    """
    return lookup(df, lookup_df.hint("merge"), join_key, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast threshold. Triggers no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_totals(input_df: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add aggregates computed per ``key`` to every row.

    A window function would move an entire group into one task. This uses partial aggregation
    and joins the totals back instead, at the cost of reading ``input_df`` twice.
    """
    return lookup(
        input_df,
        input_df.groupBy(key).agg(
            *(total.alias(name) for name, total in totals.items())
        ),
        key,
        "inner",
    )
