"""Deterministic sampling for tables of any size, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.draws import Draws
from cartloom.operators.joins import lookup
from cartloom.operators.ranking import with_row_number, with_running_totals
from cartloom.storage.scratch import materialize


def stratified_sample(
    df: DataFrame, key: str, stratum_col: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(group_size / downsample_factor)`` rows per stratum without replacement. ``key`` must be unique."""
    ranked = with_row_number(
        df, [Draws(seed, key).bits("order"), key], "_position", [stratum_col]
    )
    sizes = df.groupBy(stratum_col).agg(F.count("*").alias("group_size"))
    is_sampled = (F.col("_position") - 1) * downsample_factor < F.col("group_size")
    return (
        lookup(ranked, sizes, stratum_col, "inner").filter(is_sampled).drop("_position")
    )


def sample_uniform(
    df: DataFrame, choices: DataFrame, key: str, draws: Draws
) -> DataFrame:
    """Join each row to a uniformly sampled row of ``choices``. The added columns are null if ``choices`` is empty."""
    indexed_df = df.withColumn("_ticket", draws.below(key, max(choices.count(), 1)) + 1)
    return lookup(
        indexed_df, with_row_number(choices, [key], "_ticket"), "_ticket"
    ).drop("_ticket")


def sample_weighted(
    df: DataFrame, choices: DataFrame, key: str, weight: Column, draws: Draws
) -> DataFrame:
    """Like ``sample_uniform``, but with probability proportional to a positive integer ``weight``.

    Each choice covers an interval of the cumulative weight, and each row draws an integer below the total.
    The range is split into about as many buckets as there are choices, which turns the
    range join into an equi-join. A choice with a large weight spans many buckets.
    """
    choices = materialize(choices)
    choice_count, total_weight = choices.agg(
        F.count("*"), F.coalesce(F.sum(weight), F.lit(1))
    ).first()
    bucket_size = total_weight // max(choice_count, 1)

    def get_bucket(value: Column) -> Column:
        return F.floor(value / bucket_size)

    random_value = F.col("_ticket")
    lower = F.col("_sold") - weight
    upper = F.col("_sold") - 1
    intervals = with_running_totals(choices, [key], {"_sold": weight})
    intervals = intervals.withColumn(
        "_bucket", F.explode(F.sequence(get_bucket(lower), get_bucket(upper)))
    )
    return (
        df.withColumn("_ticket", draws.below(key, total_weight))
        .join(
            intervals,
            (get_bucket(random_value) == F.col("_bucket"))
            & random_value.between(lower, upper),
            "left",
        )
        .drop("_ticket", "_sold", "_bucket")
    )
