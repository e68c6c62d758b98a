"""Customer journey reports: purchase funnel, cart abandonment, conversion and attribution.

These reports avoid self-joining a user's events. They compare per-key min and max timestamps, or
find the nearest event among per-second aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import BUY, CART, VIEW, is_action
from cartloom.functions.numbers import sum_if
from cartloom.functions.text import ascii_lower, empty_to_null
from cartloom.functions.times import DAY, MINUTE
from cartloom.operators.joins import lookup
from cartloom.operators.rows import explode_tuples, filter_not_null, filter_valid_events
from cartloom.operators.sequences import with_nearest
from cartloom.storage.scratch import materialize


def build_funnel(log: DataFrame, items: DataFrame) -> DataFrame:
    """Count the user-item pairs at each stage of the view, cart and purchase funnel, per category.

    A pair counts as bought if and only if a cart addition falls between its first view and its last
    purchase, so only those two timestamps are joined to the cart additions.
    """
    keys = ["user_id", "item_id"]
    event_time = F.col("event_time")
    viewed = (
        _filter_actions(log, VIEW, BUY)
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_action(VIEW), event_time)).alias("first_view"),
            F.max(F.when(is_action(BUY), event_time)).alias("last_buy"),
        )
        .filter(F.col("first_view").isNotNull())
    )
    viewed = materialize(viewed)
    carted = (
        lookup(_filter_actions(log, CART), viewed, keys, "inner")
        .filter(event_time >= F.col("first_view"))
        .groupBy(*keys)
        .agg(F.bool_or(event_time <= F.col("last_buy")).alias("is_bought"))
    )
    stages = viewed.select(
        "item_id", F.lit(False).alias("is_carted"), F.lit(False).alias("is_bought")
    ).union(carted.select("item_id", F.lit(True), "is_bought"))
    return (
        lookup(stages, items, "item_id")
        .groupBy("category")
        .agg(
            F.count_if(~F.col("is_carted")).alias("viewed"),
            F.count_if("is_carted").alias("carted"),
            F.count_if("is_bought").alias("bought"),
        )
        .withColumns(
            {
                "cart_rate": F.try_divide("carted", "viewed"),
                "buy_rate": F.try_divide("bought", "carted"),
            }
        )
    )


def abandoned_carts(log: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize cart additions made after the last purchase, or with no purchase at all, per user and item."""
    keys = ["user_id", "item_id"]
    event_time = F.col("event_time")
    last_buy = F.col("last_buy")
    last_purchases = (
        _filter_actions(log, BUY)
        .groupBy(*keys)
        .agg(F.max(event_time).alias("last_buy"))
    )
    abandoned = (
        lookup(_filter_actions(log, CART), last_purchases, keys)
        .filter(last_buy.isNull() | (event_time > last_buy))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("open_count"),
            F.min(event_time).alias("first_cart_time"),
            F.max(event_time).alias("last_cart_time"),
            F.bool_or(last_buy.isNotNull()).alias("bought_before"),
        )
    )
    return lookup(abandoned, items.select("item_id", "price"), "item_id")


def cart_conversions(log: DataFrame, within: int = DAY) -> DataFrame:
    """Match each distinct cart addition to the user's first purchase of the item in the next ``within`` seconds."""
    keys = ["user_id", "item_id"]
    events_by_second = (
        _filter_actions(log, CART, BUY)
        .groupBy(*keys, F.unix_seconds("event_time").alias("second"))
        .agg(
            F.max(F.when(is_action(CART), F.col("event_time"))).alias("cart_time"),
            F.max(F.when(is_action(BUY), F.col("event_time"))).alias("bought_at"),
        )
    )
    matched = with_nearest(events_by_second, keys, "bought_at", within, "buy_time")
    return filter_not_null(matched, "cart_time").select(*keys, "cart_time", "buy_time")


def search_conversions(events: DataFrame, within: int = 30 * MINUTE) -> DataFrame:
    """Count searches per normalized term, and those followed by a purchase in the next ``within`` seconds.

    Only searches and purchases are used, so the caller may filter out other events.
    """
    normalized_term = empty_to_null(
        F.trim(ascii_lower(F.translate("search_term", "+", " ")))
    )
    valid_events = materialize(
        filter_valid_events(events).select(
            "user_id",
            F.unix_seconds("event_time").alias("second"),
            normalized_term.alias("search_term"),
            F.when(is_action(BUY), True).alias("is_buy"),
        )
    )
    events_by_second = valid_events.groupBy("user_id", "second").agg(
        F.max("is_buy").alias("is_buy")
    )
    conversions = with_nearest(
        events_by_second, ["user_id"], "is_buy", within, "is_converted"
    ).filter("is_converted")
    return (
        lookup(
            filter_not_null(valid_events, "search_term"),
            conversions.drop("is_buy"),
            ["user_id", "second"],
        )
        .groupBy("search_term")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count("is_converted").alias("converted_count"),
        )
        .withColumn("conversion_rate", F.col("converted_count") / F.col("search_count"))
    )


def path_attribution(actions: DataFrame, lookback: int = 7 * DAY) -> DataFrame:
    """Attribute each purchase to the first-touch and last-touch access paths of the user's prior non-purchase actions.

    The last touch is found by searching backward from the purchase, and the first touch by searching
    forward from the start of its ``lookback`` window. Ties within a second are broken by the
    smallest path, and purchases without a touch are attributed to a null path.
    """
    event_second = F.unix_seconds("event_time")
    is_buy = is_action(BUY)
    timestamps = F.when(
        is_buy, F.array(event_second, event_second - lookback)
    ).otherwise(F.array(event_second))
    events_by_second = (
        filter_valid_events(
            actions.filter(is_buy | F.col("access_path").isNotNull()), "user_id"
        )
        .select("*", F.posexplode(timestamps).alias("mark_no", "second"))
        .groupBy("user_id", "second")
        .agg(
            F.min(F.when(~is_buy, F.col("access_path"))).alias("touch"),
            F.count_if(is_buy & (F.col("mark_no") == 0)).alias("purchases"),
            F.count_if(F.col("mark_no") == 1).alias("lookbacks_opened"),
        )
    )
    events_by_second = with_nearest(
        events_by_second, ["user_id"], "touch", lookback, "next_touch"
    )
    events_by_second = with_nearest(
        events_by_second, ["user_id"], "touch", -lookback, "previous_touch"
    )
    attributions = explode_tuples(
        ("access_path", "buys", "is_first"),
        [
            (F.col("next_touch"), F.col("lookbacks_opened"), True),
            (F.col("previous_touch"), F.col("purchases"), False),
        ],
    )
    return (
        events_by_second.select(attributions)
        .filter(F.col("buys") > 0)
        .groupBy("access_path")
        .agg(
            sum_if(F.col("is_first"), "buys").alias("first_touch_buys"),
            sum_if(~F.col("is_first"), "buys").alias("last_touch_buys"),
        )
    )


def _filter_actions(log: DataFrame, *action_types: str) -> DataFrame:
    """Return rows of the given action types that have a user, an item and a valid timestamp."""
    valid_events = filter_valid_events(
        log.filter(F.col("action_type").isin(*action_types)), "user_id", "item_id"
    )
    return valid_events.select("user_id", "item_id", "action_type", "event_time")
