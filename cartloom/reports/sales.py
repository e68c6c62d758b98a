"""Revenue by category, item and buyer. Purchases are pre-aggregated per item before joining the catalog."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.numbers import sum_if
from cartloom.functions.times import utc_date
from cartloom.operators.joins import lookup
from cartloom.operators.ranking import with_running_totals
from cartloom.operators.rows import (
    explode_tuples,
    filter_not_null,
    filter_parsed_not_null,
    filter_valid_events,
)
from cartloom.storage.scratch import materialize

GRADES = 5


def category_revenue(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sales, units and revenue per category and UTC day, with each category's running revenue."""
    running_window = Window.partitionBy("category").orderBy("sale_date")
    return (
        lookup(
            _aggregate_daily_sales(purchases),
            filter_not_null(items, "price"),
            "item_id",
            "inner",
        )
        .groupBy("category", "sale_date")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        )
        .withColumn("running_revenue", F.sum("revenue").over(running_window))
    )


def historic_revenue(purchases: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compute each item's revenue at the price in effect on each sale date, and at its initial catalog price.

    This is an as-of join: an item's price periods and daily sales are unioned and sorted, with at most
    two rows per day, and the latest period's price is forward-filled onto each sales row.
    """
    periods = price_history.select(
        "item_id",
        F.col("valid_from").alias("sale_date"),
        F.struct("price").alias("period"),
    )
    # Nulls sort first, so the undated catalog price comes first and a price change precedes that day's sales.
    fill_window = (
        Window.partitionBy("item_id")
        .orderBy("sale_date", "quantity")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    price = F.col("price")
    quantity = F.col("quantity")
    return (
        _aggregate_daily_sales(purchases)
        .unionByName(periods, allowMissingColumns=True)
        .withColumn(
            "price", F.last("period", ignorenulls=True).over(fill_window)["price"]
        )
        .groupBy("item_id")
        .agg(
            F.sum(quantity).alias("units"),
            sum_if(price.isNull(), quantity).alias("unpriced_units"),
            F.zeroifnull(F.sum(quantity * price)).alias("revenue"),
            (F.sum(quantity) * F.max(F.when(F.col("sale_date").isNull(), price))).alias(
                "catalog_revenue"
            ),
        )
        .filter(F.col("units").isNotNull())
    )


def revenue_concentration(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Rank all sold items by revenue, with cumulative revenue and cumulative share of the total."""
    revenues = materialize(
        filter_parsed_not_null(purchases, "item_id", "quantity")
        .filter(F.col("quantity") > 0)
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("units"))
        .join(items.filter(F.col("price") > 0), "item_id")
        .select("item_id", (F.col("units") * F.col("price")).alias("revenue"))
    )
    totals = {"rank_no": F.lit(1), "cumulative_revenue": F.col("revenue")}
    ranked = with_running_totals(revenues, [F.desc("revenue"), "item_id"], totals)
    return ranked.withColumn(
        "cumulative_share",
        F.col("cumulative_revenue") / revenues.agg(F.sum("revenue")).scalar(),
    )


def customer_value(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each buyer's last purchase date, purchase count and spend, with RFM quintile scores from 1 to 5."""
    user_item_totals = (
        filter_valid_events(purchases)
        .groupBy("user_id", "item_id")
        .agg(
            F.max("event_time").alias("last_time"),
            F.count("*").alias("buys"),
            F.sum("quantity").alias("units"),
        )
    )
    buyers = materialize(
        lookup(user_item_totals, items, "item_id")
        .groupBy("user_id")
        .agg(
            utc_date(F.max("last_time")).alias("last_buy_date"),
            F.sum("buys").alias("buy_count"),
            F.zeroifnull(F.sum(F.col("units") * F.col("price"))).alias("spend"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_buy_date").cast("bigint"),
        "frequency_score": F.col("buy_count"),
        "spend_score": F.col("spend"),
    }
    return _add_quantile_grades(buyers, measures)


def _aggregate_daily_sales(purchases: DataFrame) -> DataFrame:
    return (
        filter_parsed_not_null(purchases, "event_time", "item_id", "quantity")
        .groupBy("item_id", utc_date("event_time").alias("sale_date"))
        .agg(F.count("*").alias("sale_count"), F.sum("quantity").alias("quantity"))
    )


def _add_quantile_grades(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a quantile grade for each measure, based on the fraction of rows with a strictly smaller value.

    The input rows are never sorted. Cumulative counts over each measure's distinct values give
    the lower bound of each grade, and only those few bounds are collected to the driver.
    """
    frequencies = (
        df.select(explode_tuples(("measure", "value"), measures.items()))
        .groupBy("measure", "value")
        .count()
    )
    grade = F.expr(f"1 + {GRADES} * (up_to - count) div {max(df.count(), 1)}")
    lower_bounds = (
        with_running_totals(
            frequencies, ["value"], {"up_to": F.col("count")}, ["measure"]
        )
        .groupBy("measure", grade.alias("grade"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    for name, value in measures.items():
        eligible_grades = [
            F.when(value >= row.lowest, row.grade)
            for row in lower_bounds
            if row.measure == name
        ]
        df = df.withColumn(name, F.array_max(F.array(F.lit(1), *eligible_grades)))
    return df
