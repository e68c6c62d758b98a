"""Rating files: tab-separated user, item, rating and date, with no header or quoting.

The full rating file is an export of the rating table, so it is read permissively, allowing missing values.
Incremental deliveries come from external sources and are validated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.functions.text import NUMBER_PATTERN, empty_to_null, full_match
from cartloom.functions.times import iso_date
from cartloom.operators.rows import prevent_filter_pushdown
from cartloom.sources import files

COLUMNS = ("user_id", "item_id", "rating", "rated_on")
SCHEMA = "user_id bigint, item_id bigint, rating int, rated_on date"
LOWEST_RATING, HIGHEST_RATING = 1, 5

_VALID_LINE_PATTERN = (
    rf"{NUMBER_PATTERN}\t{NUMBER_PATTERN}\t[{LOWEST_RATING}-{HIGHEST_RATING}]\t[^\t]*"
)


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one rating per non-empty line. Missing or unparseable fields are null.

    Spark's CSV reader is not used because it drops lines whose fields are all empty.
    """
    ratings = typed_lines(
        files.read_lines(spark, location).filter(F.col("raw_line") != "")
    )
    return prevent_filter_pushdown(ratings, "user_id", "item_id").select(*COLUMNS)


def write_files(ratings: DataFrame, folder: str) -> None:
    """Write one line per rating, overwriting ``folder``. Nulls are written as empty fields."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in COLUMNS]
    files.write_lines(
        ratings.select(F.concat_ws("\t", *fields).alias("raw_line")), folder
    )


def is_valid_line() -> Column:
    """Return whether ``raw_line`` has four fields, numeric IDs and a rating from 1 to 5. The date is not validated."""
    return full_match(F.col("raw_line"), _VALID_LINE_PATTERN)


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` rows into typed columns, dropping invalid lines."""
    return typed_lines(lines.filter(is_valid_line()))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with four typed columns. Missing or unparseable fields are null."""
    columns = {}
    for position, field in enumerate(StructType.fromDDL(SCHEMA)):
        raw_value = F.get("_fields", position)
        is_date = field.dataType.typeName() == "date"
        columns[field.name] = (
            iso_date(raw_value)
            if is_date
            else empty_to_null(raw_value).try_cast(field.dataType)
        )
    return (
        lines.withColumn("_fields", F.split("raw_line", "\t"))
        .withColumns(columns)
        .drop("_fields", "raw_line")
    )


def has_valid_rating() -> Column:
    """Return whether ``rating`` is between 1 and 5, inclusive."""
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def star_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null user and item IDs and a rating from 1 to 5."""
    return ratings.filter(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & has_valid_rating()
    )
