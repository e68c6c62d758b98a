"""Table exports for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import KNOWN_ACTIONS
from cartloom.functions.numbers import convert_list_price
from cartloom.operators.joins import lookup
from cartloom.operators.ranking import with_row_number
from cartloom.operators.rows import filter_valid_events
from cartloom.sources.access_log import render_lines
from cartloom.sources.records import FIRST_ID


def to_access_log(actions: DataFrame, items: DataFrame) -> DataFrame:
    """Convert the CSV event log to raw access-log lines, so that both logs can share a parser.

    Search events use the item's category as the search term. Rows the format cannot represent are
    dropped: those with an unknown action, an unparseable timestamp, or a null or negative numeric field.
    """
    has_valid_numbers = F.expr("user_id >= 0 AND item_id >= 0 AND preference >= 0")
    valid_actions = filter_valid_events(
        actions.filter(has_valid_numbers & F.col("action_type").isin(*KNOWN_ACTIONS))
    )
    return render_lines(
        lookup(
            valid_actions,
            items.select("item_id", F.col("category").alias("search_term")),
            "item_id",
        )
    )


def renumber_catalog(items: DataFrame, first_id: int = FIRST_ID) -> DataFrame:
    """Return the catalog with a sequential ``new_id``, assigned in ``item_id`` order, and a converted ``new_price``."""
    return with_row_number(items, ["item_id"], "position").select(
        "item_id",
        (F.col("position") + first_id - 1).alias("new_id"),
        "item_name",
        convert_list_price(F.col("price")).alias("new_price"),
        "category",
    )
