"""Low-dimensional item embeddings in which items with users in common are close together.

Item vectors are initialized randomly. Each iteration propagates normalized weighted sums from items
to users and back (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random
Projection", 2019). Every step is a join and a sum, so a popular item's rows are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.draws import Draws
from cartloom.functions.vectors import direction
from cartloom.operators.joins import lookup
from cartloom.operators.rows import filter_not_null
from cartloom.storage.scratch import materialize, temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

ITEM_VECTORS = Table(
    "itemVectors", "item_id bigint, user_count bigint, embedding array<double>"
)


def train(
    log_df: DataFrame,
    warehouse: Warehouse,
    seed: int,
    dimensions: int = 32,
    min_users: int = 5,
    iterations: int = 3,
) -> None:
    """Train on user-item interactions and save a unit-length embedding per item with at least ``min_users`` users."""
    with temporary_results(warehouse.spark):
        edges_df = materialize(
            filter_not_null(log_df, "user_id", "item_id")
            .select("user_id", "item_id")
            .distinct()
        )
        dim_indices = F.lit(list(range(dimensions)))
        initial_vector = F.transform(
            dim_indices, lambda dim: Draws(seed, "item_id", dim).normal("start", 0, 1)
        )
        items_df = (
            edges_df.groupBy("item_id")
            .agg(F.count("*").alias("links"))
            .withColumn("vector", initial_vector)
        )
        for _ in range(iterations):
            users_df = _aggregate_embeddings(
                lookup(edges_df, items_df, "item_id", "inner"), "user_id", dimensions
            )
            items_df = materialize(
                _aggregate_embeddings(
                    lookup(edges_df, users_df, "user_id", "inner"),
                    "item_id",
                    dimensions,
                )
            )
        embeddings_df = items_df.withColumnsRenamed(
            {"links": "user_count", "vector": "embedding"}
        )
        warehouse.replace(
            ITEM_VECTORS, embeddings_df.filter(F.col("user_count") >= min_users)
        )


def _aggregate_embeddings(edges_df: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Compute each key's degree (``links``) and normalized neighbor vector sum, downweighting high-degree neighbors."""
    weighted_sum = F.expr(
        f"array({', '.join(f'sum(vector[{dim}] * weight)' for dim in range(dimensions))})"
    )
    weighted_df = edges_df.withColumn("weight", 1 / F.sqrt("links"))
    summed_df = weighted_df.groupBy(key).agg(
        F.count("*").alias("links"), weighted_sum.alias("vector")
    )
    return summed_df.withColumn("vector", direction("vector"))
