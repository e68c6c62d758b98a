"""Row filters and helpers for building small literal DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given source columns. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block filter pushdown on columns parsed from text, so that they are not parsed again.

    Spark would otherwise inline the parsing expression into downstream filters. Passing the values
    through a single-row generator acts as an optimizer barrier.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def filter_parsed_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``filter_not_null`` to columns parsed from text, without parsing them again."""
    return filter_not_null(prevent_filter_pushdown(df, *columns), *columns)


def filter_valid_events(df: DataFrame, *columns: str) -> DataFrame:
    """Keep log rows with a parseable ``event_time`` and no nulls in the given source columns."""
    return filter_parsed_not_null(
        filter_not_null(df, *columns) if columns else df, "event_time"
    )


def explode_tuples(names: Sequence[str], tuples: Iterable[Sequence]) -> Column:
    """Build a generator for ``select`` that emits one row per tuple of literals or columns."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, values)))
        for values in tuples
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, names: Sequence[str], tuples: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python on the executors."""
    return spark.range(1, numPartitions=1).select(explode_tuples(names, tuples))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()})" for field in fields
    )
    return spark.sql(f"VALUES ({nulls})").toDF(*fields.names).limit(0)
