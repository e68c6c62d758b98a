"""Numeric expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_STEP = 1e-9


def round_score(score: Column) -> Column:
    """Round to nine decimal places so that floating-point error cannot affect thresholds or tie-breaking.

    Avoids ``F.round``, which would allocate a BigDecimal for each of the many scored pairs.
    """
    return F.signum(score) * F.floor(F.abs(score) * 1e9 + 0.5) / 1e9


def as_bigint(col_name: str) -> Column:
    """Cast a high-precision count to bigint, failing the job on overflow instead of returning a wrong value."""
    overflow_error = F.raise_error(
        F.concat(F.lit(f"{col_name} does not fit a bigint: "), F.col(col_name))
    )
    return F.coalesce(F.col(col_name).try_cast("bigint"), overflow_error)


def convert_list_price(list_price: Column) -> Column:
    """Convert a price from cents to whole currency units, rounded half-even to the nearest ten."""
    return (F.bround(list_price / 1000) * 10).cast("int")


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
