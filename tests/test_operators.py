"""Tests that compare the generic operators with brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.operators.graph import connected_components, pagerank
from cartloom.operators.joins import lookup
from cartloom.operators.overlap import prune_dominated_rows, sum_pair_products
from cartloom.operators.pairs import GroupMembers
from cartloom.operators.ranking import with_running_totals, top_k
from cartloom.operators.sequences import with_nearest, with_forward_sum
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    sorted_rows,
    session_settings,
)

MEMBERS_SCHEMA = "team bigint, player bigint, amount bigint"


def skewed_team_rows():
    """Return skewed rows with three large groups and twenty small ones."""
    rng = random.Random(3)
    group_sizes = [50, 45, 40, *(rng.randint(1, 6) for _ in range(20))]
    rosters = [rng.sample(range(60), size) for size in group_sizes]
    return [
        (team, player, rng.randint(1, 6))
        for team, roster in enumerate(rosters)
        for player in roster
    ]


def test_block_join_emits_each_pair_once_and_spreads_large_group_across_partitions(
    spark, small_blocks
):
    groups = GroupMembers(
        make_df(spark, MEMBERS_SCHEMA, skewed_team_rows()), ["team"], "player"
    )
    pairs = sorted_rows(
        groups.pairs().select("team", "player1", "player2", F.spark_partition_id())
    )
    expected = [
        (a[0], a[1], b[1])
        for a, b in itertools.product(skewed_team_rows(), repeat=2)
        if a[0] == b[0] and a[1] < b[1]
    ]
    assert_same_rows([pair[:3] for pair in pairs], expected)
    assert len({partition_id for team, _, _, partition_id in pairs if team == 0}) > 4
    assert groups.dominant() == [0, 1, 2]


def test_pair_sums_are_exact_when_dominant_groups_are_processed_separately(
    spark, small_blocks
):
    expected = defaultdict(int)
    for (team, first, x), (other_team, second, y) in itertools.product(
        skewed_team_rows(), repeat=2
    ):
        if team == other_team and first < second:
            expected[first, second] += x * y
    product_columns = {"product": ("amount", "amount")}
    actual_df = sum_pair_products(
        GroupMembers(
            make_df(spark, MEMBERS_SCHEMA, skewed_team_rows()), ["team"], "player"
        ),
        product_columns,
        enough=F.col("product") > 45,
    )
    assert_same_rows(
        actual_df,
        [(*pair, product) for pair, product in expected.items() if product > 45],
    )


def test_pruning_keeps_all_rows_dominated_fewer_than_k_times_and_few_others(
    spark, small_blocks
):
    rng = random.Random(5)
    rows = [(key, rng.random()) for key in range(200)]
    is_dominated = F.expr("key2 > key1 AND value2 > value1")
    candidates_df = prune_dominated_rows(
        make_df(spark, "key bigint, value double", rows), "key", is_dominated, k=2
    )
    required_rows = {
        (key, value)
        for key, value in rows
        if sum(other > value for _, other in rows[key + 1 :]) < 2
    }
    assert required_rows <= set(sorted_rows(candidates_df))
    assert candidates_df.count() < 40


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    rows = [([None, "a", "a", "b"][key % 4], key, key % 7 - 2) for key in range(300)]
    input_df = make_df(spark, "kind string, key bigint, amount bigint", rows)
    actual_df = with_running_totals(
        input_df, [F.desc("key")], {"total": F.col("amount")}, ["kind"]
    )
    expected = [
        (
            *row,
            sum(
                other[2] for other in rows if other[0] == row[0] and other[1] >= row[1]
            ),
        )
        for row in rows
    ]
    assert_same_rows(actual_df, expected)


def test_top_k_applies_limit_before_shuffle(spark):
    plan = executed_plan(
        top_k(spark.range(100).withColumn("kind", F.col("id") % 2), ["kind"], ["id"], 3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_lookup_uses_skew_join_between_two_aggregations(spark, many_tasks):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "xxhash64(id) % 1000000 AS value"
    )
    joined_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.expr("sum(value / count)"))
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with session_settings(
        spark, {f"spark.sql.adaptive.{name}": "10k" for name in size_settings}
    ):
        assert "skew=true" in executed_plan(joined_df)


def sparse_time_series_rows():
    rng = random.Random(9)
    seconds_by_key = {key: rng.sample(range(-60, 60), 50) for key in (1, 2)}
    return [
        (key, second, rng.choice([None, None, second]))
        for key in seconds_by_key
        for second in seconds_by_key[key]
    ]


@pytest.mark.parametrize("reach", [7, -7])
def test_finds_nearest_non_null_value_across_time_buckets(spark, reach):
    non_null_values = {
        (key, second): value
        for key, second, value in sparse_time_series_rows()
        if value is not None
    }
    offsets = sorted(range(min(0, reach), max(0, reach) + 1), key=abs)
    expected = [
        (
            key,
            second,
            value,
            next(
                (
                    second + offset
                    for offset in offsets
                    if (key, second + offset) in non_null_values
                ),
                None,
            ),
        )
        for key, second, value in sparse_time_series_rows()
    ]
    input_df = make_df(
        spark, "key bigint, second bigint, fact bigint", sparse_time_series_rows()
    )
    assert_same_rows(
        with_nearest(input_df, ["key"], "fact", reach, "nearest"), expected
    )


def test_forward_sum_spans_time_buckets(spark):
    rows = [
        (key, second, value or 1) for key, second, value in sparse_time_series_rows()
    ]
    expected = [
        (*row, sum(r[2] for r in rows if r[0] == row[0] and 0 <= r[1] - row[1] < 10))
        for row in rows
    ]
    input_df = make_df(spark, "key bigint, second bigint, amount bigint", rows)
    assert_same_rows(
        with_forward_sum(input_df, ["key"], "amount", 10, "ahead"), expected
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *itertools.pairwise(chain),
        *((60, leaf) for leaf in range(50, 58)),
        (2**40, -3),
        (-3, 2**40),
    ]
    expected = (
        [(node, 100) for node in chain]
        + [(node, 50) for node in (60, *range(50, 58))]
        + [(-3, -3), (2**40, -3)]
    )
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_pagerank_matches_power_iteration(spark):
    weights = {
        (0, 1): 3,
        (0, 2): 1,
        (1, 2): 2,
        (2, 0): 1,
        (2, 3): 5,
        (4, 0): 1,
        (5, 6): 2,
        (6, 5): 1,
    }
    adjacency = np.zeros((7, 7))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(7, 1 / 7)
    for _ in range(20):
        scores = 0.15 / 7 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    incoming_weights = Counter()
    for (_, target), weight in weights.items():
        incoming_weights[target] += weight
    edges_df = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, w) for edge, w in weights.items()],
    )
    assert_same_rows(
        pagerank(edges_df, 20, 0.85),
        [(node, float(scores[node]), incoming_weights[node]) for node in range(7)],
    )
