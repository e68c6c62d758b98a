"""Match add-to-cart events to subsequent purchases, allowing for out-of-order arrival.

A stream-stream join would pair every cart event with every purchase for the same user and item,
and would not emit unmatched carts until the watermark passes them. Instead, each micro-batch is
stored in date partitions, and conversions are recomputed for the dates it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.functions.actions import BUY, CART
from cartloom.functions.times import DAY, utc_date
from cartloom.operators.rows import filter_valid_events
from cartloom.reports.journeys import cart_conversions
from cartloom.sources import action_log
from cartloom.storage.table import Table
from cartloom.storage.warehouse import expand_date_partitions, distinct_partitions
from cartloom.streaming.lateness import is_too_late
from cartloom.streaming.output import StreamOutput

CARTS_AND_BUYS = Table(
    "cartsAndBuys",
    "user_id bigint, item_id bigint, action_type string, event_time timestamp, event_date date, batch_id bigint",
    partition_by=("event_date", "batch_id"),
)
CONVERSIONS = Table(
    "cartConversions",
    "user_id bigint, item_id bigint, cart_time timestamp, buy_time timestamp, event_date date",
    partition_by=("event_date",),
)


def match_carts(rows: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Match each distinct add-to-cart event to its first purchase within 24 hours, or null if there is none yet."""
    warehouse = output.warehouse
    actions_df = filter_valid_events(
        action_log.parse_actions(rows.filter(F.col("action_type").isin(CART, BUY))),
        "user_id",
        "item_id",
    )

    def update_conversions(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(
            CARTS_AND_BUYS, batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        batch_dates = distinct_partitions(batch_df, "event_date")
        candidates_df = warehouse.read(
            CARTS_AND_BUYS, expand_date_partitions(batch_dates, before=1, after=1)
        )
        conversions_df = cart_conversions(candidates_df, within=DAY).withColumn(
            "event_date", utc_date("cart_time")
        )
        is_affected = F.col("event_date").isin(
            expand_date_partitions(batch_dates, before=1, after=0)
        )
        warehouse.replace_partitions(CONVERSIONS, conversions_df.filter(is_affected))

    on_time_df = actions_df.filter(~is_too_late()).select(
        "user_id", "item_id", "action_type", "event_time"
    )
    return [
        output.maintain(
            CONVERSIONS,
            on_time_df.withColumn("event_date", utc_date("event_time")),
            update_conversions,
        )
    ]
