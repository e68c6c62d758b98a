"""The initial load, the daily load, and the scheduled entry point that chooses between them.

Loads overwrite whole tables, so reruns and retries never create duplicate rows.
"""

import logging
import time
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.rows import create_literal_df, create_empty_df
from cartloom.plans import feeds, tables
from cartloom.recommend.lists import event_recommendations
from cartloom.recommend.similarity import (
    DEFAULT_THRESHOLDS,
    VISIT_COLUMNS,
    Thresholds,
    extract_item_visits,
)
from cartloom.session import run_concurrently
from cartloom.sources import ratings as rating_files
from cartloom.sources import records
from cartloom.storage import paths
from cartloom.storage.scratch import temporary_results
from cartloom.storage.table import Table, Target
from cartloom.storage.warehouse import Warehouse

BOOTSTRAP, DAILY = "bootstrap", "daily"
# Non-empty from the time an initial load starts writing until all five tables are written.
INITIAL_LOAD_MARKER = Table("firstLoadUnfinished", "is_unfinished boolean")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputFiles:
    """Input paths for a load, each a file, directory or glob. Only the initial load requires all four."""

    log: str
    ratings: str
    users: str | None = None
    items: str | None = None
    log_feed: feeds.Feed = feeds.ACCESS_LOG


@dataclass(frozen=True)
class Attempt:
    """A scheduled load attempt: its branch (``None`` if the target was unreachable) and its error, if any."""

    branch: str | None
    error: Exception | None = None

    @property
    def written(self) -> tuple[Table, ...]:
        """The tables known to have been overwritten by the end of the attempt."""
        if self.error:
            return ()
        return tables.ALL if self.branch == BOOTSTRAP else tables.DAILY


@dataclass
class LoadProgress:
    """State shared across retries of a load: the ``parsed`` inputs and the tables already ``written``."""

    parsed: list | None = None
    written: set[Table] = field(default_factory=set)

    def once(self, target: Target, table: Table, write_fn: Callable[[], None]) -> None:
        """Call ``write_fn``, unless the table was already written successfully and still exists."""
        if not (table in self.written and target.exists(table)):
            write_fn()
            self.written.add(table)

    def replace(self, target: Target, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``, skipping writes that already completed (see ``once``)."""
        self.once(target, table, lambda: target.replace(table, df))


@dataclass(frozen=True)
class Loader:
    """Loads input files into a target. Invalid log rows are written to ``quarantine``."""

    spark: SparkSession
    inputs: InputFiles
    target: Target
    quarantine: Warehouse
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def run(self, branch: str, progress: LoadProgress | None = None) -> None:
        """Overwrite all five tables in a ``BOOTSTRAP`` load, or the recommendations and ratings in a ``DAILY`` load.

        Attempts on the same files can share ``progress`` if the caller wraps them in one ``temporary_results`` block.
        """
        spark = self.spark
        inputs = self.inputs
        feed = self.inputs.log_feed
        if branch == DAILY:
            write_tables, log_columns, dimension_readers = (
                write_daily_tables,
                VISIT_COLUMNS,
                [],
            )
        elif inputs.users and inputs.items:
            write_tables, log_columns = write_all_tables, tables.LOGS.columns
            dimension_readers = [
                lambda: records.USERS.read_files(spark, inputs.users),
                lambda: records.ITEMS.read_files(spark, inputs.items),
            ]
        else:
            raise ValueError(
                "A first load needs the locations of the user and item files."
            )
        ratings = rating_files.read_files(spark, inputs.ratings)
        with nullcontext() if progress else temporary_results(spark):
            progress = progress or LoadProgress()
            if progress.parsed is None:
                progress.parsed = run_concurrently(
                    spark,
                    lambda: feed.split(feed.read(spark, inputs.log), log_columns),
                    *dimension_readers
                )
            (log, rejected_df), *dimension_dfs = progress.parsed
            write_quarantine = partial(
                feed.replace_quarantine, rejected_df, self.quarantine
            )
            run_concurrently(
                spark,
                lambda: write_tables(
                    self.target, log, ratings, *dimension_dfs, self.thresholds, progress
                ),
                lambda: progress.once(
                    self.quarantine, feed.quarantine, write_quarantine
                ),
            )

    def due_branch(self) -> str:
        """Return ``BOOTSTRAP`` if the users table is missing or the initial load is incomplete, otherwise ``DAILY``."""
        if not self.target.exists(tables.USERS):
            return BOOTSTRAP
        return (
            BOOTSTRAP
            if self.target.exists(INITIAL_LOAD_MARKER)
            and not self.target.read(INITIAL_LOAD_MARKER).isEmpty()
            else DAILY
        )

    def scheduled(self, retries: int = 1, retry_delay: float = 300) -> list[Attempt]:
        """Run the load that is due, retrying after ``retry_delay`` seconds on failure.

        Returns all attempts, ending with the successful one, or raises the last error once retries are exhausted.
        A ``ValueError`` indicates invalid arguments and is not retried.

        A retry reuses the parsed inputs and writes only the remaining tables.
        If an input file has since been added, removed or modified, the load restarts from scratch.
        """
        failed_attempts = []
        progress = None
        previous_fingerprint = None
        with temporary_results(self.spark):
            while True:
                branch = None
                try:
                    branch = self.due_branch()
                    fingerprint = branch, self._input_stamps(branch)
                    if fingerprint != previous_fingerprint:
                        progress, previous_fingerprint = LoadProgress(), fingerprint
                    self.run(branch, progress)
                except Exception as error:
                    failed_attempts.append(Attempt(branch, error))
                    logger.error(
                        "Attempt %d at the %s load failed: %s",
                        len(failed_attempts),
                        branch or "scheduled",
                        error,
                    )
                    if len(failed_attempts) > retries or isinstance(error, ValueError):
                        raise
                    time.sleep(retry_delay)
                else:
                    return [*failed_attempts, Attempt(branch)]

    def _input_stamps(self, branch: str) -> list[set]:
        inputs = self.inputs
        locations = [inputs.log, inputs.ratings] + (
            [] if branch == DAILY else [inputs.users, inputs.items]
        )
        return [
            paths.list_file_metadata(self.spark, location)
            for location in locations
            if location
        ]


def write_daily_tables(
    target: Target,
    log: DataFrame,
    ratings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    progress: LoadProgress | None = None,
) -> None:
    """Overwrite the ratings table and rebuild the recommendations from a parsed, materialized log and the ratings."""
    visits, progress = extract_item_visits(log), progress or LoadProgress()

    def write_recommendations() -> None:
        target.replace(
            tables.RECOMMENDATIONS, event_recommendations(visits, ratings, thresholds)
        )

    run_concurrently(
        log.sparkSession,
        lambda: progress.once(target, tables.RECOMMENDATIONS, write_recommendations),
        lambda: progress.replace(target, tables.RATINGS, ratings),
    )


def write_all_tables(
    target: Target,
    log: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    progress: LoadProgress | None = None,
) -> None:
    """Overwrite all five tables, keeping ``INITIAL_LOAD_MARKER`` set until every write completes."""
    progress = progress or LoadProgress()
    target.replace(
        INITIAL_LOAD_MARKER,
        create_literal_df(log.sparkSession, INITIAL_LOAD_MARKER.columns, [[True]]),
    )
    run_concurrently(
        log.sparkSession,
        lambda: write_daily_tables(target, log, ratings, thresholds, progress),
        lambda: progress.replace(target, tables.USERS, users),
        lambda: progress.replace(target, tables.ITEMS, items),
        lambda: progress.replace(target, tables.LOGS, log),
    )
    target.replace(
        INITIAL_LOAD_MARKER,
        create_empty_df(log.sparkSession, INITIAL_LOAD_MARKER.schema),
    )


def summarize_table(target: Target, table: Table) -> DataFrame:
    """Return one row with a table's row count and distinct user and item counts (null if the column is absent)."""
    distinct_counts = [
        (
            F.count_distinct(id_col)
            if id_col in table.columns
            else F.lit(None).cast("bigint")
        ).alias(output_col)
        for id_col, output_col in (("user_id", "user_count"), ("item_id", "item_count"))
    ]
    return target.read(table).agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        *distinct_counts
    )
