"""The legacy CSV event log: one row per action, including the visit's access channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.text import empty_to_null
from cartloom.functions.times import parse_log_timestamp, iso_date, day_start
from cartloom.sources import csv_records, files

HEADER = ("ID", "Action", "Access_path", "timestamp", "preference", "ItemID")
COLUMNS = (
    "user_id",
    "action_type",
    "access_path",
    "logged_at",
    "preference",
    "item_id",
)
SCHEMA = "user_id bigint, action_type string, access_path string, logged_at string, preference int, item_id bigint"


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the action log. Large files are split across tasks, even if quoted fields contain line breaks."""
    return csv_records.read_typed(spark, location, SCHEMA, HEADER)


def stream_files(
    spark: SparkSession, folder: str, options: dict | None = None
) -> DataFrame:
    """Stream log rows and their ``file_date`` from a date-partitioned folder.

    Each line is one row unless the ``multiLine`` option is set.
    """
    csv_schema = ", ".join(
        f"`{name}` {field.split()[1]}"
        for name, field in zip(HEADER, SCHEMA.split(", "))
    )
    reader = spark.readStream.options(**files.CSV_DIALECT, **(options or {}))
    return reader.csv(folder, schema=f"{csv_schema}, file_date date", header=True).toDF(
        *COLUMNS, "file_date"
    )


def write_files(rows: DataFrame, folder: str) -> None:
    """Write log rows as CSV, overwriting ``folder``."""
    files.write_csv(rows.select(*COLUMNS), folder, HEADER)


def parse_actions(rows: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``has_clock_time``, both null if ``logged_at`` cannot be parsed.

    The log contains two timestamp formats, both in UTC: ``dd/Mon/yyyy:HH:mm:ss``, and ``yyyy-MM-dd``,
    which is interpreted as midnight.
    """
    logged_at = F.col("logged_at")
    parsed_df = rows.withColumn(
        "event_time",
        F.coalesce(parse_log_timestamp(logged_at), day_start(iso_date(logged_at))),
    )
    return parsed_df.withColumn(
        "has_clock_time",
        F.when(F.col("event_time").isNotNull(), logged_at.contains(":")),
    )


def typed_actions(rows: DataFrame) -> DataFrame:
    """Apply ``parse_actions`` and convert empty ``action_type`` and ``access_path`` values to null."""
    cleaned_cols = {
        name: empty_to_null(F.col(name)) for name in ("action_type", "access_path")
    }
    return parse_actions(rows).withColumns(cleaned_cols)


def has_user() -> Column:
    """Return whether ``user_id`` is non-null. False for header lines repeated within a file."""
    return F.col("user_id").isNotNull()
