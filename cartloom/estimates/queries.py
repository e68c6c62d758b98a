"""Approximate queries over a folder of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.estimates import similar_sets, sketches
from cartloom.sources.shop import Shop
from cartloom.storage.warehouse import Warehouse


def approx_category_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and all-time distinct users per category from daily sketches stored under ``out_dir``."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.replace(
        sketches.DAILY_REACH, sketches.build_daily_reach(shop.actions, shop.items)
    )
    return sketches.rollup_weekly_reach(warehouse.read(sketches.DAILY_REACH))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items, users and client hosts that account for at least half a percent of log events."""
    return sketches.find_heavy_hitters(Shop(spark, data_dir).events)


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per web server."""
    return sketches.estimate_size_quantiles(Shop(spark, data_dir).events)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who rated nearly the same items, such as accounts in a coordinated rating ring."""
    return similar_sets.find_similar_users(Shop(spark, data_dir).ratings)
