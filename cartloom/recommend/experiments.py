"""Control groups and random baselines for evaluating recommendations. Deterministic for a given seed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import BUY, is_action
from cartloom.functions.draws import Draws
from cartloom.operators.sampling import sample_weighted, stratified_sample


def sample_control_group(
    users: DataFrame, seed: int, sampling_interval: int = 10
) -> DataFrame:
    """Sample one in ``sampling_interval`` users of each sex, rounded up, to receive no recommendations."""
    return stratified_sample(
        users.select("user_id", "sex"), "user_id", "sex", sampling_interval, seed
    )


def sample_random_recommendations(
    users: DataFrame, items: DataFrame, events: DataFrame, seed: int
) -> DataFrame:
    """Sample one catalog item per user, with probability proportional to its purchase count."""
    purchase_counts = (
        events.filter(is_action(BUY))
        .groupBy("item_id")
        .agg(F.count("*").alias("item_weight"))
    )
    item_weights = purchase_counts.join(items, "item_id", "left_semi")
    return sample_weighted(
        users.select("user_id"),
        item_weights,
        "item_id",
        F.col("item_weight"),
        Draws(seed, "user_id"),
    )
