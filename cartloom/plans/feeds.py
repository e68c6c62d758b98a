"""Input feed definitions and their ingestion into typed tables.

Invalid input never fails a job and is never dropped: every raw row is either accepted or quarantined.
"""

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.plans import tables
from cartloom.session import run_concurrently
from cartloom.sources import (
    access_log,
    action_log,
    csv_records,
    files,
    ratings,
    records,
)
from cartloom.storage.scratch import materialize, temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse


@dataclasses.dataclass(frozen=True)
class Feed:
    """An input feed's reader, validation rule and parser, with its target and quarantine tables."""

    read: Callable[[SparkSession, str], DataFrame]
    is_valid: Callable[[], Column]
    typed: Callable[[DataFrame], DataFrame]
    table: Table
    quarantine: Table
    reason: Callable[[], Column] | None = None

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows, parsed into typed columns."""
        return self.typed(raw_df.filter(self.is_valid()))

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the invalid rows in raw form, with their ``file_date`` and a ``reason`` if the feed defines one."""
        invalid_df = files.with_file_date(raw_df.filter(~self.is_valid()))
        return (
            invalid_df.withColumn("reason", self.reason())
            if self.reason
            else invalid_df
        )

    def split(
        self, raw_df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``accepted`` rows (``columns`` only) and the ``rejected`` rows, materialized in a single pass."""
        is_accepted = F.col("_bad_row").isNull()
        flagged_df = raw_df.withColumn(
            "_bad_row", F.when(~self.is_valid(), F.struct(*raw_df.columns))
        )
        masked_df = flagged_df.withColumns(
            {name: F.when(is_accepted, F.col(name)) for name in raw_df.columns}
        )
        parsed_df = materialize(self.typed(masked_df).select(*columns, "_bad_row"))
        return parsed_df.filter(is_accepted).select(*columns), self.rejected(
            parsed_df.filter(~is_accepted).select("_bad_row.*")
        )

    def ingest(self, raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the feed's table with the valid rows and its quarantine with the rest. Return the feed's table."""
        with temporary_results(warehouse.spark):
            accepted_df, rejected_df = self.split(raw_df, self.table.columns)
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.replace(self.table, accepted_df),
                lambda: self.replace_quarantine(rejected_df, warehouse),
            )
        return warehouse.read(self.table)

    def replace_quarantine(self, rejected_df: DataFrame, warehouse: Warehouse) -> None:
        """Overwrite the quarantine table with the rejected rows of a full load."""
        warehouse.replace(
            self.quarantine, rejected_df.withColumn("file_id", F.lit(files.WHOLE_INPUT))
        )

    def set_aside(self, raw_df: DataFrame, warehouse: Warehouse) -> None:
        """Quarantine a batch's invalid rows. Reprocessing a file does not create duplicates."""
        warehouse.replace_partitions(
            self.quarantine, self.rejected(files.with_file_ids(raw_df))
        )


def _quarantine_table(name: str, schema: str) -> Table:
    return Table(
        name, f"file_date date, {schema}", partition_by=("file_date", "file_id")
    )


ACCESS_LOG = Feed(
    read=files.read_lines,
    is_valid=access_log.is_event,
    typed=access_log.with_fields,
    table=tables.LOGS,
    quarantine=_quarantine_table("rejectedLogLines", "raw_line string, reason string"),
    reason=access_log.why_malformed,
)
ACTION_LOG = Feed(
    read=action_log.read_files,
    is_valid=action_log.has_user,
    typed=action_log.typed_actions,
    table=Table(
        "actionsData",
        "user_id bigint, action_type string, access_path string, event_time timestamp, "
        "has_clock_time boolean, preference int, item_id bigint",
    ),
    quarantine=_quarantine_table("rejectedActions", action_log.SCHEMA),
)
RATINGS = Feed(
    read=files.read_named_lines,
    is_valid=ratings.is_valid_line,
    typed=ratings.typed_lines,
    table=tables.RATINGS,
    quarantine=_quarantine_table("rejectedRatingLines", "raw_line string"),
)
USERS = Feed(
    read=csv_records.read_records,
    is_valid=records.USERS.is_valid,
    typed=records.USERS.typed_records,
    table=tables.USERS,
    quarantine=_quarantine_table("rejectedUserRecords", "raw_record string"),
)
ITEMS = Feed(
    read=csv_records.read_records,
    is_valid=records.ITEMS.is_valid,
    typed=records.ITEMS.typed_records,
    table=tables.ITEMS,
    quarantine=_quarantine_table("rejectedItemRecords", "raw_record string"),
)
