"""Segment users by clustering their activity across categories.

A user's *profile* gives each category's share of their actions.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.operators.joins import lookup, with_totals
from cartloom.operators.ranking import with_row_number
from cartloom.operators.rows import filter_not_null
from cartloom.session import run_concurrently
from cartloom.storage.scratch import materialize
from cartloom.storage.table import Table

MEAN_PROFILES = Table(
    "segmentProfiles", "segment_no int, category string, mean_share double"
)


def build_user_profiles(actions_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return one row per user and category, with ``actions`` and their ``share`` of the user's ``action_count``."""
    counts_df = (
        lookup(
            filter_not_null(actions_df, "user_id", "item_id"),
            filter_not_null(items_df, "category"),
            "item_id",
            "inner",
        )
        .groupBy("user_id", "category")
        .agg(F.count("*").alias("actions"))
    )
    totals_df = with_totals(
        materialize(counts_df), "user_id", action_count=F.sum("actions")
    )
    return totals_df.withColumn("share", F.col("actions") / F.col("action_count"))


def assign_segments(
    profiles_df: DataFrame, seed: int, segment_count: int = 8, num_runs: int = 3
) -> DataFrame:
    """Add ``segment_no`` to the output of ``build_user_profiles``, using the lowest-cost of several k-means runs.

    Profiles are sparse vectors over all categories. If there are at most ``segment_count`` distinct
    profiles, each becomes its own segment.
    """
    categories_df = with_row_number(
        profiles_df.select("category").distinct(), ["category"], "place"
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("place") - 1).alias("index"), "share"))
    ).alias("profile")
    users_df = materialize(
        lookup(profiles_df, categories_df, "category", "inner")
        .groupBy("user_id")
        .agg(entries)
    )
    num_distinct, max_index = users_df.agg(
        F.count_distinct("profile"), F.max(F.array_max("profile.index"))
    ).first()
    if num_distinct <= segment_count:
        profiles = users_df.agg(F.sort_array(F.collect_set("profile"))).scalar()
        assigned_df = users_df.withColumn(
            "segment_no", (F.array_position(profiles, F.col("profile")) - 1).cast("int")
        )
    else:
        features_df = materialize(
            users_df.select(
                "user_id", _to_sparse_vector("profile", max_index + 1).alias("features")
            )
        )
        params = {"k": segment_count, "predictionCol": "segment_no", "solver": "row"}
        estimators = [KMeans(seed=seed + run, **params) for run in range(num_runs)]
        models = run_concurrently(
            profiles_df.sparkSession,
            *(lambda est=est: est.fit(features_df) for est in estimators),
        )
        assigned_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    return lookup(
        profiles_df, assigned_df.select("user_id", "segment_no"), "user_id", "inner"
    )


def compute_mean_profiles(segmented_df: DataFrame) -> DataFrame:
    """Compute the mean share per segment and category.

    Each user's shares sum to 1, so a segment's shares sum to its user count.
    """
    sums_df = segmented_df.groupBy("segment_no", "category").agg(
        F.sum("share").alias("share")
    )
    totals_df = with_totals(sums_df, "segment_no", users=F.round(F.sum("share")))
    return totals_df.withColumn("mean_share", F.col("share") / F.col("users"))


def compute_squared_distances(
    segmented_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Compute each user's squared distance to their segment's centroid, joining only the user's own categories."""
    centroids_df = with_totals(
        centroids_df, "segment_no", squared_length=F.sum(F.col("mean_share") ** 2)
    )
    distance = F.max("squared_length") + F.expr("sum(share * (share - 2 * mean_share))")
    return (
        lookup(segmented_df, centroids_df, ["segment_no", "category"], "inner")
        .groupBy("user_id", "action_count", "segment_no")
        .agg(F.greatest(distance, F.lit(0.0)).alias("squared_distance"))
    )


def _to_sparse_vector(entries: str, size: int) -> Column:
    """Build an MLlib sparse vector by parsing its JSON representation, since no SQL function constructs one."""
    sparse = F.expr(
        f"named_struct('type', 0, 'size', {size}, 'indices', {entries}.index, 'values', {entries}.share)"
    )
    return F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
