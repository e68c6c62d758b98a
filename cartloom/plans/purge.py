"""Purge dormant accounts and all their data from the five core tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.times import day_start
from cartloom.operators.joins import lookup
from cartloom.operators.rows import create_literal_df, filter_not_null
from cartloom.plans import tables
from cartloom.plans.loads import summarize_table
from cartloom.recommend.lists import event_recommendations
from cartloom.recommend.similarity import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    extract_item_visits,
)
from cartloom.session import run_concurrently
from cartloom.storage.scratch import materialize, temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse


def find_dormant_accounts(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    """Return the ``user_id`` of each registered user with no events or ratings on or after ``cutoff_date``."""
    recent_events = warehouse.read(tables.LOGS).filter(
        F.col("event_time") >= day_start(F.lit(cutoff_date))
    )
    recent_ratings = warehouse.read(tables.RATINGS).filter(
        F.col("rated_on") >= cutoff_date
    )
    active_users = (
        recent_events.select("user_id")
        .union(recent_ratings.select("user_id"))
        .distinct()
    )
    return (
        filter_not_null(warehouse.read(tables.USERS), "user_id")
        .select("user_id")
        .join(active_users, "user_id", "left_anti")
    )


def purge_dormant(
    warehouse: Warehouse, cutoff_date: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Delete the dormant accounts' rows, rebuild the recommendations without them, and remove old table versions.

    The users table is updated last, so rerunning an interrupted purge finds the same accounts.
    Returns each table's ``rows_before``, ``rows_after`` and ``users_after``.
    """
    spark = warehouse.spark
    counts_before = run_concurrently(
        spark, *(warehouse.read(table).count for table in tables.ALL)
    )
    with temporary_results(spark):
        dormant_users = materialize(find_dormant_accounts(warehouse, cutoff_date))

        def delete_dormant_rows(table: Table) -> None:
            warehouse.replace(
                table,
                lookup(warehouse.read(table), dormant_users, "user_id", "left_anti"),
            )

        run_concurrently(
            spark,
            lambda: delete_dormant_rows(tables.LOGS),
            lambda: delete_dormant_rows(tables.RATINGS),
        )
        visits = extract_item_visits(warehouse.read(tables.LOGS))
        ratings = warehouse.read(tables.RATINGS)
        warehouse.replace(
            tables.RECOMMENDATIONS, event_recommendations(visits, ratings, thresholds)
        )
        delete_dormant_rows(tables.USERS)
    for table in (tables.LOGS, tables.RATINGS, tables.RECOMMENDATIONS, tables.USERS):
        warehouse.forget_former_rows(table)

    summaries = run_concurrently(
        spark, *(summarize_table(warehouse, table).first for table in tables.ALL)
    )
    report_rows = [
        (
            summary.table_name,
            *(
                F.lit(count).cast("bigint")
                for count in (rows_before, summary.row_count, summary.user_count)
            ),
        )
        for rows_before, summary in zip(counts_before, summaries)
    ]
    return create_literal_df(
        spark, ("table_name", "rows_before", "rows_after", "users_after"), report_rows
    )
