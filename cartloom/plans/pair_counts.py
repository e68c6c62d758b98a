"""Incrementally maintained counts of co-rated item pairs.

A refresh processes only the users in a delivery, and only their pairs that include a newly rated
item. Each delivery is numbered and staged before it is applied, and its updated counts are written
to the table layer with the same number. A refresh can therefore be rerun, or resumed after any
failed write, without double counting ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.operators.pairs import (
    GATHERED_PAIRS_PER_TASK,
    Workload,
    join_within_groups,
    get_task_count,
)
from cartloom.operators.rows import create_literal_df, create_empty_df
from cartloom.recommend.similarity import count_corated_pairs, count_user_item_ratings
from cartloom.sources import files
from cartloom.storage.scratch import materialize, temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

PAIR_COUNTS = Table(
    "pairCounts",
    "item1 bigint, item2 bigint, pair_count bigint, previous_count bigint",
    key=("item1", "item2"),
)
DELIVERIES = Table(
    "pairCountDeliveries",
    "user_id bigint, item_id bigint, times bigint, file_id string, delivery_no int",
    partition_by=("delivery_no",),
)
APPLIED_DELIVERIES = Table(
    "pairCountProgress",
    "is_applied boolean, delivery_no int",
    partition_by=("delivery_no",),
)


def start(ratings: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the pair counts from historical ratings as delivery 0, unless the table already exists."""
    if warehouse.exists(PAIR_COUNTS):
        return
    delivery_columns = {"file_id": F.lit(files.WHOLE_INPUT), "delivery_no": F.lit(0)}
    warehouse.replace(
        DELIVERIES, count_user_item_ratings(ratings).withColumns(delivery_columns)
    )
    with temporary_results(warehouse.spark):
        counts = count_corated_pairs(warehouse.read(DELIVERIES), is_stored=True)
        warehouse.replace(
            PAIR_COUNTS, counts.withColumn("previous_count", F.lit(0).cast("bigint"))
        )


def refresh(new_ratings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the pair counts with new ratings, skipping files that were already ingested.

    Returns the changed pairs with their old and new counts.
    """
    with temporary_results(warehouse.spark):
        _store_delivery(files.with_file_ids(new_ratings), warehouse)
    changes = create_empty_df(warehouse.spark, PAIR_COUNTS.schema)
    pending = sorted(
        _stored_delivery_numbers(DELIVERIES, warehouse)
        - _stored_delivery_numbers(APPLIED_DELIVERIES, warehouse)
    )
    for delivery_no in pending:
        with temporary_results(warehouse.spark):
            rating_counts = _rating_counts_before_and_after(delivery_no, warehouse)
            updated_counts = _apply_count_deltas(
                warehouse.read_before(PAIR_COUNTS, delivery_no), rating_counts
            )
            warehouse.upsert(PAIR_COUNTS, updated_counts, delivery_no)
        warehouse.replace_partitions(
            APPLIED_DELIVERIES,
            create_literal_df(
                warehouse.spark, APPLIED_DELIVERIES.columns, [(True, delivery_no)]
            ),
        )
        changes = changes.union(warehouse.read_layer(PAIR_COUNTS, delivery_no))
    if len(pending) == 1:
        return changes.selectExpr(
            *PAIR_COUNTS.key, "previous_count AS old_count", "pair_count AS new_count"
        )
    aggregations = F.min("previous_count").alias("old_count"), F.max(
        "pair_count"
    ).alias("new_count")
    return changes.groupBy(*PAIR_COUNTS.key).agg(*aggregations)


def _stored_delivery_numbers(table: Table, warehouse: Warehouse) -> set[int]:
    return {0, *map(int, warehouse.partitions(table))}


def _store_delivery(new_ratings: DataFrame, warehouse: Warehouse) -> None:
    ingested_files = (
        warehouse.read(DELIVERIES)
        .filter(F.col("delivery_no") > 0)
        .select("file_id")
        .distinct()
    )
    delivery = (
        lookup(new_ratings, ingested_files, "file_id", "left_anti")
        .groupBy("user_id", "item_id", "file_id")
        .agg(F.count("*").alias("times"))
        .withColumn(
            "delivery_no",
            F.lit(max(_stored_delivery_numbers(DELIVERIES, warehouse)) + 1),
        )
    )
    warehouse.replace_partitions(DELIVERIES, delivery)


def _rating_counts_before_and_after(
    delivery_no: int, warehouse: Warehouse
) -> DataFrame:
    """Count ratings per user and item ``before`` and ``after`` a delivery, for the users in that delivery."""
    ratings = warehouse.read(DELIVERIES).filter(F.col("delivery_no") <= delivery_no)
    is_new = F.col("delivery_no") == delivery_no
    return materialize(
        lookup(
            ratings,
            ratings.filter(is_new).select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.sum("times").alias("after"),
            F.sum(F.when(is_new, 0).otherwise(F.col("times"))).alias("before"),
        )
    )


def _pair_count_deltas(rating_counts: DataFrame, workload: Workload) -> DataFrame:
    """Compute each user's delta for each pair: their pair count after the delivery minus the count before."""
    other_items = rating_counts.toDF(
        "user_id", "other_id", "other_after", "other_before"
    )
    # Two newly rated items match in both orders, so keep only the row with the smaller ID on the left.
    join_condition = F.expr("other_after = other_before OR item_id < other_id")
    return join_within_groups(
        rating_counts.filter("after > before"),
        other_items,
        ["user_id"],
        join_condition,
        workload,
    ).selectExpr(
        "least(item_id, other_id) AS item1",
        "greatest(item_id, other_id) AS item2",
        "after * other_after - before * other_before AS added",
    )


def _apply_count_deltas(
    stored_counts: DataFrame, rating_counts: DataFrame
) -> DataFrame:
    """Return the changed pairs' counts. A shuffle hash join built on the summed deltas avoids sorting the stored counts."""
    key = list(PAIR_COUNTS.key)
    previous_count = F.zeroifnull("pair_count")
    workload = Workload.of(
        rating_counts,
        ["user_id"],
        is_left=F.expr("after > before"),
        is_right=F.lit(True),
    )
    num_partitions = get_task_count(
        rating_counts, workload.pair_count, GATHERED_PAIRS_PER_TASK
    )
    deltas = (
        _pair_count_deltas(rating_counts, workload)
        .repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(F.sum("added").alias("added"))
    )
    joined_df = deltas.hint("shuffle_hash").join(
        stored_counts.repartition(num_partitions, *key), key, "left"
    )
    return joined_df.withColumns(
        {
            "previous_count": previous_count,
            "pair_count": previous_count + F.col("added"),
        }
    )
