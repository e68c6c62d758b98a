"""Jobs that read a directory of shop tables and persist their results.

Each job writes under ``out_dir`` and returns the data it wrote. If ``out_dir`` is omitted, it writes
to a new temporary directory that lasts for the lifetime of the Spark application.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.plans import (
    appends,
    dashboards,
    exports,
    feeds,
    loads,
    merges,
    pair_counts,
    partner_lists,
    prices,
    purge,
    retention,
    tables,
)
from cartloom.sources import access_log, files, ratings, records
from cartloom.sources.shop import Shop
from cartloom.storage import paths
from cartloom.storage.scratch import materialize, temporary_results
from cartloom.storage.warehouse import Warehouse


def access_log_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable log lines with their rejection reasons, for repair and replay."""
    feed = feeds.ACCESS_LOG
    warehouse = Warehouse.at(spark, out_dir)
    feed.replace_quarantine(
        feed.rejected(Shop(spark, data_dir).table("access_log")), warehouse
    )
    return warehouse.read(feed.quarantine)


def access_log_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the quarantined lines that parse as events after whitespace repair, ready for replay."""
    repaired = access_log.repair_lines(access_log_rejects(spark, data_dir, out_dir))
    return repaired.select("file_date", "rejected_line", "reason", "raw_line")


def ratings_append_from_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the preferences in the raw log to the ratings table as new ratings."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    appends.initialize_ratings(shop.ratings, warehouse)
    appends.append_log_ratings(shop.table("access_log"), warehouse)
    return warehouse.read(appends.ALL_RATINGS).drop("file_date")


def ratings_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new rating files into the table of current ratings, keyed by user and item."""
    shop = Shop(spark, data_dir)
    return _merged(merges.RATINGS, shop.ratings, shop.table("rating_lines"), out_dir)


def users_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incremental user files into the users table, keeping the latest record per user."""
    shop = Shop(spark, data_dir)
    return _merged(merges.USERS, shop.users, shop.table("user_records"), out_dir).drop(
        "file_date", "record_id"
    )


def items_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incremental item files into the catalog, keeping the latest record per item."""
    shop = Shop(spark, data_dir)
    catalog = _merged(merges.ITEMS, shop.items, shop.table("item_records"), out_dir)
    return catalog.withColumnRenamed("file_date", "last_file_date").drop("record_id")


def item_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each item's price history as validity periods."""
    shop = Shop(spark, data_dir)
    return prices.write_price_history(
        shop.items, shop.table("item_records"), Warehouse.at(spark, out_dir)
    )


def pair_counts_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored co-rated pair counts from new rating files and return the changes."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    pair_counts.start(shop.ratings, warehouse)
    return pair_counts.refresh(
        ratings.parse_valid_ratings(shop.table("rating_lines")), warehouse
    )


def dashboard_sql_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sql: str = dashboards.CATEGORY_OVERVIEW,
) -> DataFrame:
    """Load the five tables, register them as views and run ``sql`` (a per-category overview by default)."""
    dashboards.register_views(
        _load_warehouse(Shop(spark, data_dir), Warehouse.at(spark, out_dir))
    )
    return spark.sql(sql)


def action_log_to_access_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the CSV event log as raw access-log files and read the lines back."""
    shop = Shop(spark, data_dir)
    export_dir = _export_folder(spark, out_dir, "access_log")
    files.write_lines(exports.to_access_log(shop.actions, shop.items), export_dir)
    return files.read_lines(spark, export_dir)


def ratings_file_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratings in the tab-separated format that the load jobs ingest and read the lines back."""
    export_dir = _export_folder(spark, out_dir, "ratings")
    ratings.write_files(Shop(spark, data_dir).ratings, export_dir)
    return files.read_lines(spark, export_dir)


def users_file_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the users as CSV files with a header and read them back."""
    export_dir = _export_folder(spark, out_dir, "users")
    records.USERS.write_files(Shop(spark, data_dir).users, export_dir)
    return records.USERS.read_files(spark, export_dir)


def catalog_renumber_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog as CSV files with consecutive ids and converted prices; return the old and new ids."""
    catalog = exports.renumber_catalog(Shop(spark, data_dir).items)
    exported = catalog.withColumns(
        {"item_id": F.col("new_id"), "price": F.col("new_price")}
    )
    records.ITEMS.write_files(exported, _export_folder(spark, out_dir, "items"))
    return catalog


def _merged(
    target: merges.UpsertTable,
    initial_rows: DataFrame,
    updates: DataFrame,
    out_dir: str | None,
) -> DataFrame:
    warehouse = Warehouse.at(updates.sparkSession, out_dir)
    target.start(initial_rows, warehouse)
    return target.merge(updates, warehouse).whole_table()


def _load_warehouse(shop: Shop, warehouse: Warehouse) -> Warehouse:
    with temporary_results(shop.spark):
        events = materialize(shop.events.select(*tables.LOGS.columns))
        loads.write_all_tables(warehouse, events, shop.ratings, shop.users, shop.items)
    return warehouse


def _export_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return paths.join(Warehouse.at(spark, out_dir).root, "exports", name)
