"""Text and CSV file I/O. Folders named ``file_date=yyyy-MM-dd`` add a ``file_date`` partition column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.storage.scratch import materialize

# RFC 4180 quoting: embedded quotes are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Sentinel ``file_id`` for rows from a full load rather than an incremental, per-file load.
WHOLE_INPUT = "whole"


def with_file_date(df: DataFrame) -> DataFrame:
    """Ensure a ``file_date`` column exists, using null if the input was not partitioned by date."""
    return (
        df
        if "file_date" in df.columns
        else df.withColumn("file_date", F.lit(None).cast("date"))
    )


def with_file_ids(df: DataFrame) -> DataFrame:
    """Add a ``file_id`` that distinguishes a redelivered file from a different file with the same date.

    The ID is a hash of the file's name and contents, so it is independent of the file's location and of
    other files in the batch. Files must therefore be complete on delivery. Rows without a
    ``file_name`` are treated as one file per ``file_date``.
    """
    if "file_id" in df.columns:
        return df
    df = with_file_date(df)
    file_keys = [name for name in ("file_date", "file_name") if name in df.columns]
    checksum = F.sum(
        F.xxhash64(*sorted(df.drop("record_id").columns)).cast("decimal(20,0)")
    )
    file_ids = df.groupBy(*file_keys).agg(
        F.concat(F.lit("f"), F.hex(F.xxhash64(checksum))).alias("file_id")
    )
    return lookup(df, materialize(file_ids), file_keys)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read one ``raw_line`` per line, including empty lines. LF and CRLF terminate a line; a bare CR does not."""
    return _as_raw_lines(spark.read.text(location, lineSep="\n"))


def read_named_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with ``read_lines`` and add the source ``file_name``."""
    return read_lines(spark, location).withColumn(
        "file_name", F.col("_metadata.file_name")
    )


def stream_lines(
    spark: SparkSession, folder: str, options: dict | None = None
) -> DataFrame:
    """Stream ``raw_line`` and ``file_date`` from text files in a date-partitioned folder."""
    reader = spark.readStream.schema("value string, file_date date").options(
        **(options or {})
    )
    return _as_raw_lines(reader.text(folder, lineSep="\n"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``raw_line`` column as text, overwriting ``folder``."""
    lines.select("raw_line").write.mode("overwrite").text(folder)


def write_csv(df: DataFrame, folder: str, header: Sequence[str]) -> None:
    """Write UTF-8 CSV files with ``header``, overwriting ``folder``. Nulls are written as empty fields."""
    df.toDF(*header).write.options(**CSV_DIALECT).csv(
        folder, mode="overwrite", header=True, emptyValue=""
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _as_raw_lines(df: DataFrame) -> DataFrame:
    return df.withColumn("raw_line", strip_carriage_return(F.col("value"))).drop(
        "value"
    )
