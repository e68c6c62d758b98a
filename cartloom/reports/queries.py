"""Dashboard queries over a directory of shop tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartloom.functions.actions import BUY
from cartloom.plans import feeds
from cartloom.plans.prices import build_price_periods
from cartloom.reports import journeys, quality, sales, shoppers, stars, traffic
from cartloom.sources.access_log import RESPONSE_FIELDS, SEARCH_ACTION, parse_events
from cartloom.sources.shop import Shop


def access_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event in the raw log, with its request and response fields as columns."""
    request_fields = (
        "client_host",
        "event_time",
        "user_id",
        "http_method",
        "quantity",
        "search_term",
    )
    return Shop(spark, data_dir).events.select(*request_fields, *RESPONSE_FIELDS)


def action_log_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every logged action with item and user attributes to build the wide table used by the dashboards."""
    shop = Shop(spark, data_dir)
    return shoppers.with_attributes(shop.actions, shop.users, shop.items)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of fifteen data quality checks on the ratings and both logs."""
    shop = Shop(spark, data_dir)
    users, items = shop.users, shop.items
    return (
        quality.check_ratings(shop.ratings, users, items)
        .union(quality.check_action_log(shop.table("action_log"), users, items))
        .union(quality.check_access_log(shop.table("access_log"), users, items))
    )


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of actions and access paths, with subtotals and shares."""
    return traffic.action_distribution(Shop(spark, data_dir).actions)


def hour_band_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and purchases into the nine time-of-day bands."""
    return traffic.traffic_by_hour_band(Shop(spark, data_dir).events)


def server_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each web server's daily status code distribution, error rate and bytes sent."""
    return traffic.daily_server_stats(Shop(spark, data_dir).events)


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and purchases by referring site and browser."""
    return traffic.traffic_by_source(Shop(spark, data_dir).events)


def crawler_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts that sent 15 requests or more within a minute, which distorts weighted ratings."""
    return traffic.detect_crawlers(Shop(spark, data_dir).events)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return shoppers.sessions(Shop(spark, data_dir).events)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, weekly and monthly active users, and of new users, for every day."""
    return shoppers.count_active_users(Shop(spark, data_dir).actions)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who return in later weeks."""
    return shoppers.weekly_retention(Shop(spark, data_dir).actions)


def user_category_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted interest per user and category, including searches for the category."""
    shop = Shop(spark, data_dir)
    return shoppers.category_interest(
        parse_events(shop.table("access_log"), normalise_search=True), shop.items
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-item pairs that progress from view to cart to purchase, by category."""
    shop = Shop(spark, data_dir)
    return journeys.build_funnel(shop.actions, shop.items)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that users added to the cart and have not purchased since."""
    shop = Shop(spark, data_dir)
    return journeys.abandoned_carts(shop.actions, shop.items)


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search term's volume and rate of conversion to a purchase within 30 minutes."""
    return journeys.search_conversions(
        Shop(spark, data_dir).events_of(SEARCH_ACTION, BUY)
    )


def access_path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-touch and last-touch purchases per access path, using a seven-day lookback window."""
    return journeys.path_attribution(Shop(spark, data_dir).actions)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units and revenue per category, with a running total."""
    shop = Shop(spark, data_dir)
    return sales.category_revenue(shop.events_of(BUY), shop.items)


def revenue_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's revenue at the price in effect on each sale date, and at its initial catalog price."""
    shop = Shop(spark, data_dir)
    periods = build_price_periods(
        shop.items, feeds.ITEMS.accepted(shop.table("item_records"))
    )
    return sales.historic_revenue(shop.events_of(BUY), periods)


def item_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold items by revenue, with cumulative shares."""
    shop = Shop(spark, data_dir)
    return sales.revenue_concentration(shop.events_of(BUY), shop.items)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores for every buyer."""
    shop = Shop(spark, data_dir)
    return sales.customer_value(shop.events_of(BUY), shop.items)


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star counts, mean and median rating of every catalog item."""
    shop = Shop(spark, data_dir)
    return stars.rating_summary(shop.items, shop.ratings)
