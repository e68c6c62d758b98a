"""Item price history (SCD Type 2), which preserves earlier prices when the catalog is overwritten."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.plans import feeds
from cartloom.session import run_concurrently
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

PRICE_HISTORY = Table(
    "priceHistory",
    "item_id bigint, version_no int, price int, valid_from date, valid_to date",
)


def build_price_periods(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per item and period of unchanged price, using null-safe comparison.

    ``valid_from`` is null for the catalog price. ``valid_to`` is exclusive, and null for the current
    price. Only the last of each day's ``updates`` is kept, so an item's window partition holds at
    most one row per day.
    """
    daily_prices = updates.groupBy(
        "item_id", F.col("file_date").alias("valid_from")
    ).agg(F.max_by("price", "record_id").alias("price"))
    item_window = Window.partitionBy("item_id").orderBy("valid_from")
    is_change = (F.row_number().over(item_window) == 1) | ~F.col("price").eqNullSafe(
        F.lag("price").over(item_window)
    )
    return (
        daily_prices.unionByName(
            catalog.select("item_id", "price"), allowMissingColumns=True
        )
        .withColumn("is_change", is_change)
        .filter("is_change")
        .withColumns(
            {
                "version_no": F.row_number().over(item_window),
                "valid_to": F.lead("valid_from").over(item_window),
            }
        )
        .select(*PRICE_HISTORY.columns)
    )


def write_price_history(
    catalog: DataFrame, raw_records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the price history from the initial catalog and all later item records. Return the stored table."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            PRICE_HISTORY,
            build_price_periods(catalog, feeds.ITEMS.accepted(raw_records)),
        ),
        lambda: feeds.ITEMS.replace_quarantine(raw_records, warehouse),
    )
    return warehouse.read(PRICE_HISTORY)
