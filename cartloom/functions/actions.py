"""User action types and their implicit feedback weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "View"
SEARCH = "ItemSearch"
CART = "AddtoCart"
BUY = "Buy"
KNOWN_ACTIONS = (VIEW, SEARCH, CART, BUY)

# Action weights in tenths: Buy 1.0, AddtoCart 0.8, ItemSearch 0.6 and anything else 0.2.
# Integers keep sums exact regardless of aggregation order.
WEIGHT_TENTHS = {BUY: 10, CART: 8, SEARCH: 6}
OTHER_WEIGHT_TENTHS = 2


def is_action(action: str) -> Column:
    """Check whether ``action_type`` equals ``action``. Null-safe: a null ``action_type`` returns false."""
    return F.col("action_type").eqNullSafe(action)


def weight_tenths() -> Column:
    """Return the weight of the row's ``action_type``, in tenths."""
    known_weights = [
        F.when(is_action(action), weight) for action, weight in WEIGHT_TENTHS.items()
    ]
    return F.coalesce(*known_weights, F.lit(OTHER_WEIGHT_TENTHS))


def interest_tenths() -> Column:
    """Return the row's ``preference`` multiplied by its action weight, in tenths."""
    return F.col("preference").cast("bigint") * weight_tenths()
