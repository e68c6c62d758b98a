"""Tests for array-based pair generation, compared with the pairs a self-join would produce."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartloom.operators.pairs import HOME_COLUMN, LARGE_GROUP_SETTING, GroupMembers
from cartloom.recommend.similarity import score_pairs
from tests.support import (
    assert_same_rows,
    make_df,
    sorted_rows,
    session_settings,
    track_shuffled_rows,
)

MEMBERS_SCHEMA = "team bigint, player bigint, amount bigint"
VISITS_SCHEMA = "user_id bigint, item_id bigint, tenths bigint"
RATINGS_SCHEMA = "user_id bigint, item_id bigint"


@pytest.mark.parametrize("large_group", ["12", "3000"])
def test_each_pair_has_one_partition_key_and_preserves_columns(spark, large_group):
    rng = random.Random(3)
    group_sizes = {None: 4, 0: 40, 1: 30, **{team: team % 7 for team in range(2, 30)}}
    players = [None, *range(30)]
    amounts = [None, 1, 2, 3]
    rows = [
        (team, rng.choice(players), rng.choice(amounts))
        for team, size in group_sizes.items()
        for _ in range(size)
    ]
    with session_settings(spark, {LARGE_GROUP_SETTING: large_group}):
        pairs = sorted_rows(
            GroupMembers(
                make_df(spark, MEMBERS_SCHEMA, rows), ["team"], "player"
            ).gathered_pairs()
        )
    valid_rows = [row for row in rows if None not in row[:2]]
    expected = [
        (*a, *b[1:])
        for a in valid_rows
        for b in valid_rows
        if a[0] == b[0] and a[1] < b[1]
    ]
    assert_same_rows([pair[1:] for pair in pairs], expected)
    keyed_pairs = {
        (first, second, partition_key)
        for partition_key, _, first, _, second, _ in pairs
    }
    assert set(Counter(keyed_pair[:2] for keyed_pair in keyed_pairs).values()) == {1}


def test_member_of_every_group_is_never_the_partition_key(spark):
    rows = [
        (team, player, 1) for team in range(1, 50) for player in (0, team, team + 1)
    ]
    pairs_df = GroupMembers(
        make_df(spark, MEMBERS_SCHEMA, rows), ["team"], "player"
    ).gathered_pairs()
    assert pairs_df.select(F.count("*"), F.min(HOME_COLUMN)).first() == (49 * 3, 1)


def test_scoring_shuffles_far_fewer_rows_than_pairs_and_popular_item_count_does_not_change_scores(
    spark,
):
    visits_df = make_df(
        spark,
        VISITS_SCHEMA,
        [(user, n, user * n % 7) for n in range(200) for user in range(1 + n % 3)],
    )
    ratings_df = make_df(spark, RATINGS_SCHEMA, [(1, item) for item in range(200)])
    with track_shuffled_rows(spark) as shuffled_row_counts:
        scores = sorted_rows(score_pairs(visits_df, ratings_df))
    assert len(scores) == 19_900 and 0 < sum(shuffled_row_counts) < len(scores) / 4
    for num_popular_items in (0, 70):
        assert (
            sorted_rows(score_pairs(visits_df, ratings_df, num_popular_items)) == scores
        )
