"""Tests on synthetic shop data where several bot accounts each interact with most of the catalog."""

import random
from datetime import date, datetime, timedelta

import pytest

from cartloom.operators import overlap
from cartloom.operators.pairs import LARGE_GROUP_SETTING
from cartloom.queries import QUERIES
from cartloom.recommend.neighbors import find_shared_user_neighbors
from tests.support import (
    make_df,
    make_log_line,
    sorted_rows,
    session_settings,
    write_shop,
)

DAY = date(2024, 3, 1)


@pytest.fixture(scope="module")
def three_robots(spark, tmp_path_factory):
    rng, items = random.Random(8), range(1, 61)
    user_item_pairs = [
        (bot, item)
        for bot in (1, 2, 3)
        for item in items
        if item % 7 == 0 or item % 3 != bot % 3
    ]
    user_item_pairs += [(rng.randint(10, 60), rng.choice(items)) for _ in range(160)]
    visits = [(user, item) for item in items for user in range(rng.randint(1, 14))]
    rating_dates = [date(2024, 1, 1)] * 3 + [DAY]
    return write_shop(
        tmp_path_factory.mktemp("robots"),
        ratings=[
            (*pair, rng.randint(1, 5), rng.choice(rating_dates))
            for pair in user_item_pairs
            for _ in range(rng.randint(1, 6))
        ],
        access_log=[
            (DAY, make_log_line(user, f"View?item_id={item}", rng.choice([3, 3, 4])))
            for user, item in visits
        ],
        action_log=[
            (user, "Buy", None, None, rng.choice([1, 2] * 20 + [0, -1]), item, DAY)
            for user, item in user_item_pairs
        ],
    )


def test_pair_count_grows_roughly_linearly_with_items_visited_by_bots(
    spark, monkeypatch
):
    pair_dfs = []
    original_anchored_pairs = overlap._anchored_pairs
    rng = random.Random(2)
    monkeypatch.setattr(
        overlap,
        "_anchored_pairs",
        lambda *args: pair_dfs.append(original_anchored_pairs(*args)) or pair_dfs[-1],
    )
    for num_items in (1000, 2000):
        visits = [
            (user, item, rng.randint(1, 3))
            for item in range(num_items)
            for user in (-1, -2, -3, item // 3)
        ]
        with session_settings(spark, {LARGE_GROUP_SETTING: "500"}):
            find_shared_user_neighbors(
                make_df(spark, "user_id bigint, item_id bigint, tenths bigint", visits)
            )
    small_pair_count, large_pair_count = (pairs_df.count() for pairs_df in pair_dfs)
    assert large_pair_count < 3 * small_pair_count


def test_excluding_crawler_detected_across_both_logs_changes_recommendations(
    spark, tmp_path
):
    def make_request_burst(user, item, last_second):
        timestamps = [
            datetime(2024, 3, 1) + timedelta(seconds=second)
            for second in [*range(14), last_second]
        ]
        return [
            (DAY, make_log_line(user, f"Buy?item_id={item}", 5, timestamp))
            for timestamp in timestamps
        ]

    crawler_events = make_request_burst(8, 2, last_second=59)
    fast_shopper_events = make_request_burst(9, 4, last_second=60)
    shop_dir = write_shop(
        tmp_path,
        access_log=[
            (DAY, make_log_line(1, f"View?item_id={item}")) for item in (1, 2, 3, 4)
        ]
        + crawler_events[:7]
        + fast_shopper_events,
        mirror_log=[
            *crawler_events[7:],
            (DAY, make_log_line(8, "View?item_id=0", time=None)),
        ],
        ratings=[(8, item, 3, DAY) for item in range(5)] * 32,
    )
    assert sorted_rows(
        QUERIES["recommendations_without_crawlers"](spark, shop_dir)
    ) == [
        (0, [1, 3], [], "removed"),
        (1, [3], [2, 3], "changed"),
        (2, [], [3], "added"),
    ]
