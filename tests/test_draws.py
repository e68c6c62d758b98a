"""Test that random samples and synthetic data follow their weights and are deterministic for a given seed."""

import math
from collections import Counter
from datetime import date

import pytest
from cartloom.recommend.experiments import (
    sample_control_group,
    sample_random_recommendations,
)
from cartloom.sources.shop import Shop
from tests.support import assert_same_rows, make_df, sorted_rows

PURCHASES_SCHEMA = "action_type string, item_id bigint"


def assert_matches_distribution(values, weights):
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected), value


def test_control_group_is_ten_percent_sample_stratified_by_sex(
    spark, sample_shop, many_tasks
):
    users_df = Shop(spark, sample_shop).users
    sex_by_user = dict(sorted_rows(users_df.select("user_id", "sex")))
    stratum_sizes = Counter(sex_by_user.values())
    sample = sorted_rows(sample_control_group(users_df, seed=1))
    assert Counter(sex for _, sex, _ in set(sample)) == {
        sex: math.ceil(size / 10) for sex, size in stratum_sizes.items()
    }
    assert all(
        sex_by_user[user] == sex and stratum_sizes[sex] == size
        for user, sex, size in sample
    )
    assert_matches_distribution(
        [user < sorted(sex_by_user)[len(sex_by_user) // 2] for user, _, _ in sample],
        {True: 1, False: 1},
    )
    assert (
        sorted_rows(sample_control_group(users_df.repartition(5), seed=1))
        == sample
        != sorted_rows(sample_control_group(users_df, seed=2))
    )


def test_item_sampling_is_weighted_by_purchase_count(spark, many_tasks):
    weights = {1: 1, 2: 60, 3: 1, 5: 3, 8: 15}
    log_df = make_df(
        spark,
        PURCHASES_SCHEMA,
        [("Buy", item) for item in [*Counter(weights).elements(), 99, None]]
        + [("buy", 4)],
    )
    users_df = spark.range(8000).toDF("user_id")
    items_df = spark.range(10).toDF("item_id")
    sample = sorted_rows(
        sample_random_recommendations(users_df, items_df, log_df, seed=1)
    )
    assert [user for user, _, _ in sample] == list(range(8000))
    assert all(weights[item] == weight for _, item, weight in sample)
    assert_matches_distribution([item for _, item, _ in sample], weights)
    assert_same_rows(
        sample_random_recommendations(
            users_df.repartition(3), items_df, log_df.repartition(2), seed=1
        ),
        sample,
    )


def test_recommendations_are_null_without_purchases(spark):
    users_df = spark.range(2).toDF("user_id")
    items_df = spark.range(2).toDF("item_id")
    sample_df = sample_random_recommendations(
        users_df, items_df, make_df(spark, PURCHASES_SCHEMA, [("View", 1)]), seed=1
    )
    assert sorted_rows(sample_df) == [(0, None, None), (1, None, None)]
