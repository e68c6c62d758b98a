"""Test that incremental updates produce the same tables regardless of batch grouping, order or replay."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartloom.functions.times import utc_date
from cartloom.plans import (
    appends,
    feeds,
    merges,
    pair_counts,
    partner_lists,
    queries,
    retention,
    tables,
)
from cartloom.recommend.similarity import (
    Thresholds,
    count_corated_pairs,
    count_user_item_ratings,
)
from cartloom.sources import files, ratings
from cartloom.sources.shop import LINES_SCHEMA, Shop
from cartloom.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_reference_query,
    parquet_file_mtimes,
    make_df,
    make_log_line,
    sorted_rows,
    track_scanned_rows,
    track_shuffled_rows,
    write_file,
)


@pytest.fixture
def shop(spark, odd_shop):
    return Shop(spark, odd_shop)


def split_by_file_date(df, split_date):
    return df.filter(F.col("file_date") < split_date), df.filter(
        F.col("file_date") >= split_date
    )


def make_daily_batch(spark, day, lines):
    return make_df(spark, LINES_SCHEMA, [(date(2024, 3, day), line) for line in lines])


def test_log_append_partitions_late_events_by_event_date_and_is_idempotent(
    shop, warehouse
):
    earlier_df, later_df = split_by_file_date(
        shop.table("access_log"), date(2024, 3, 31)
    )
    for batch_df in (earlier_df, later_df, later_df):
        appends.append_log_files(batch_df, warehouse)
    expected_df = shop.events.withColumn("event_date", utc_date("event_time")).select(
        *appends.DAILY_LOG.columns
    )
    assert_same_rows(warehouse.read(appends.DAILY_LOG), expected_df)
    assert_same_rows(
        warehouse.read(feeds.ACCESS_LOG.quarantine),
        run_reference_query(shop.folder, "access_log_rejects"),
    )
    totals_df = appends.summarize_log_days(warehouse).agg(
        F.sum("event_count"), F.sum("late_count")
    )
    assert sorted_rows(totals_df) == [
        (expected_df.count(), expected_df.filter("file_date > event_date").count())
    ]


def test_log_ratings_append_is_idempotent(spark, shop, warehouse):
    queries.ratings_append_from_log(spark, shop.folder, warehouse.root)
    rerun_df = queries.ratings_append_from_log(spark, shop.folder, warehouse.root)
    assert_same_rows(
        rerun_df, run_reference_query(shop.folder, "ratings_append_from_log")
    )


@pytest.mark.parametrize("kind", ["ratings", "users", "items"])
def test_merges_are_order_independent_and_idempotent(shop, warehouse, kind):
    target, initial_df, source_name, split_date = {
        "ratings": (merges.RATINGS, shop.ratings, "rating_lines", date(2024, 4, 2)),
        "users": (merges.USERS, shop.users, "user_records", date(2024, 3, 15)),
        "items": (merges.ITEMS, shop.items, "item_records", date(2024, 3, 15)),
    }[kind]
    raw_df = shop.table(source_name)
    columns = target.feed.table.columns
    target.start(initial_df, warehouse)
    mtimes_before = parquet_file_mtimes(warehouse.root)
    for batch_df in reversed(split_by_file_date(raw_df, split_date)):
        target.merge(batch_df, warehouse)
    assert mtimes_before < parquet_file_mtimes(warehouse.root)
    target.start(initial_df, warehouse)
    assert (
        target.merge(raw_df, warehouse)
        .whole_table()
        .filter("change_type != 'unchanged'")
        .isEmpty()
    )
    expected = run_reference_query(shop.folder, f"{kind}_upsert")
    assert_same_rows(
        warehouse.read(target.table).select(columns), expected.select(columns)
    )
    assert (
        warehouse.read(target.feed.quarantine).count()
        + target.feed.accepted(raw_df).count()
        == raw_df.count()
    )


def test_late_initial_load_preserves_incremental_updates(shop, warehouse):
    merges.ITEMS.merge(shop.table("item_records"), warehouse)
    merges.ITEMS.start(shop.items, warehouse)
    columns = shop.items.columns
    expected = run_reference_query(shop.folder, "items_upsert")
    assert_same_rows(
        warehouse.read(merges.ITEMS.table).select(columns), expected.select(columns)
    )

    appends.append_log_ratings(shop.table("access_log"), warehouse)
    appends.initialize_ratings(shop.ratings, warehouse)
    all_ratings_df = warehouse.read(appends.ALL_RATINGS).drop("file_date")
    assert_same_rows(
        all_ratings_df, run_reference_query(shop.folder, "ratings_append_from_log")
    )


class FailAfterUpsert(Warehouse):
    def upsert(self, *args):
        super().upsert(*args)
        raise OSError("stopped by the test")


def test_pair_counts_match_full_recompute_after_failure_and_replay(
    spark, shop, warehouse
):
    new_ratings_df = ratings.parse_valid_ratings(shop.table("rating_lines"))
    pair_counts.start(shop.ratings, warehouse)
    mtimes_before = parquet_file_mtimes(warehouse.root)
    with pytest.raises(OSError):
        pair_counts.refresh(
            split_by_file_date(new_ratings_df, date(2024, 4, 2))[0],
            FailAfterUpsert(spark, warehouse.root),
        )
    assert not pair_counts.refresh(new_ratings_df, warehouse).isEmpty()
    assert pair_counts.refresh(new_ratings_df, warehouse).isEmpty()
    assert mtimes_before < parquet_file_mtimes(warehouse.root)
    expected_df = count_corated_pairs(
        count_user_item_ratings(
            shop.ratings.unionByName(new_ratings_df.drop("file_date"))
        )
    ).drop("user_count")
    assert_same_rows(
        warehouse.read(pair_counts.PAIR_COUNTS).select(expected_df.columns), expected_df
    )


def test_refresh_adds_updates_and_removes_partner_lists(spark, warehouse):
    corated_items = [(1, 2), (3, 4), (5, 6, 7), (8, 9)]
    ratings_df = make_df(
        spark,
        "user_id bigint, item_id bigint",
        [(items[0], item) for items in corated_items for item in items],
    )

    def refresh(day, visits):
        log_df = make_daily_batch(
            spark,
            day,
            [
                make_log_line(user, f"View?item_id={item}", preference)
                for user, item, preference in visits
            ],
        )
        return partner_lists.refresh_partner_lists(
            log_df, ratings_df, warehouse, Thresholds(min_score=0.96, min_pairs=0)
        )

    refresh(1, [(1, item, 1) for item in (1, 2, 3, 5, 6, 8, 9)])
    changes_df = refresh(2, [(2, 2, 5), (1, 4, 1), (1, 7, 1)])
    assert sorted_rows(changes_df) == [
        (1, [2], [], "removed"),
        (3, [], [4], "added"),
        (5, [6], [6, 7], "changed"),
        (6, [], [7], "added"),
    ]
    assert sorted_rows(warehouse.read(partner_lists.PARTNER_LISTS)) == [
        (3, [4]),
        (5, [6, 7]),
        (6, [7]),
        (8, [9]),
    ]


def test_same_day_log_files_are_ingested_once_regardless_of_directory(
    spark, warehouse, tmp_path
):
    log_files = [
        ("web-1", "log", 1),
        ("web-2", "log", 2),
        ("web-3", "other", 2),
        ("resent", "log", 1),
    ]
    for input_dir, file_name, user in log_files:
        write_file(
            tmp_path / input_dir / "file_date=2024-03-01" / file_name,
            f"{make_log_line(user, 'View?item_id=5')}\ncut off",
        )
        lines_df = files.read_named_lines(spark, str(tmp_path / input_dir))
        appends.append_log_files(lines_df, warehouse)
        appends.append_log_ratings(lines_df, warehouse)
    for table in (appends.DAILY_LOG, appends.ALL_RATINGS):
        assert sorted_rows(warehouse.read(table).select("user_id")) == [
            (1,),
            (2,),
            (2,),
        ]
    assert warehouse.read(feeds.ACCESS_LOG.quarantine).count() == 3


def test_distinct_same_day_rating_files_each_increment_pair_counts(spark, warehouse):
    pair_counts.start(
        make_df(spark, "user_id bigint, item_id bigint", [(1, 5)]), warehouse
    )
    changes = [
        sorted_rows(
            pair_counts.refresh(
                ratings.parse_valid_ratings(
                    make_daily_batch(spark, 1, [f"1\t{item}\t3\t"])
                ),
                warehouse,
            )
        )
        for item in (6, 7, 6)
    ]
    assert changes == [[(5, 6, 0, 1)], [(5, 7, 0, 1), (6, 7, 0, 1)], []]


def test_refresh_shuffles_pair_increments_and_existing_pairs_once_each(
    spark, warehouse, many_tasks
):
    pair_counts.start(
        make_df(
            spark, "user_id bigint, item_id bigint", [(1, item) for item in range(100)]
        ),
        warehouse,
    )
    new_ratings_df = ratings.parse_valid_ratings(
        make_daily_batch(spark, 1, [f"1\t{item}\t3\t" for item in range(99, 140)])
    )
    with track_shuffled_rows(spark) as shuffle_row_counts:
        changes = sorted_rows(pair_counts.refresh(new_ratings_df, warehouse))
    pairs = [
        (item_a, item_b)
        for item_a in range(140)
        for item_b in range(max(item_a + 1, 99), 140)
    ]
    assert changes == [
        (*pair, int(pair[1] == 99), 2 if 99 in pair else 1) for pair in pairs
    ]
    assert sorted(count for count in shuffle_row_counts if count > 1000) == [
        len(pairs),
        100 * 99 // 2,
    ]


def test_pair_counts_avoid_redundant_rating_scans(spark, warehouse):
    existing_ratings = [(user, item) for user in range(500) for item in (1, 2)]
    with track_scanned_rows(spark) as initial_scan_row_counts:
        pair_counts.start(
            make_df(spark, "user_id bigint, item_id bigint", existing_ratings),
            warehouse,
        )
    # Three scans: count items per user, count users per item, and generate pairs.
    assert sum(initial_scan_row_counts) == 3 * len(existing_ratings)

    lines = [f"{user}\t3\t5\t" for user in range(500)]
    with track_scanned_rows(spark) as refresh_scan_row_counts:
        changes_df = pair_counts.refresh(
            ratings.parse_valid_ratings(make_daily_batch(spark, 1, lines)), warehouse
        )
    # Four scans: select the batch's users, count their items, and read each side of the pair join.
    assert sum(refresh_scan_row_counts) // (len(existing_ratings) + len(lines)) == 4
    assert sorted_rows(changes_df) == [(1, 3, 0, 500), (2, 3, 0, 500)]


def test_pair_counts_handle_nulls_duplicates_user_skew_and_empty_batch(
    spark, warehouse, small_blocks
):
    def count_pairs(rows):
        non_null_rows = [row for row in rows if None not in row]
        return Counter(
            (item_a, item_b)
            for user_a, item_a in non_null_rows
            for user_b, item_b in non_null_rows
            if user_a == user_b and item_a < item_b
        )

    def refresh(rows):
        lines = [f"{user}\t{item}\t3\t".replace("None", "") for user, item in rows]
        return pair_counts.refresh(
            ratings.parse_valid_ratings(make_daily_batch(spark, 1, lines)), warehouse
        )

    null_key_rows = [(None, 1), (None, 2), (2, None), (None, None)]
    existing_ratings = [
        *((1, item) for item in range(20)),
        (2, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        *null_key_rows,
    ]
    new_ratings = [
        *((1, item) for item in range(15, 30)),
        (2, 2),
        (2, 2),
        (4, 1),
        *null_key_rows,
    ]
    pair_counts.start(
        make_df(spark, "user_id bigint, item_id bigint", existing_ratings), warehouse
    )
    assert sorted_rows(refresh([])) == []
    old_counts = count_pairs(existing_ratings)
    new_counts = count_pairs(existing_ratings + new_ratings)
    assert_same_rows(
        refresh(new_ratings),
        [
            (*pair, old_counts[pair], new_counts[pair])
            for pair in new_counts - old_counts
        ],
    )
    result_df = warehouse.read(pair_counts.PAIR_COUNTS).drop("previous_count")
    assert_same_rows(result_df, [(*pair, count) for pair, count in new_counts.items()])


class FailBeforeEmptyingPartitions(Warehouse):
    def empty_partitions(self, *args):
        raise OSError("stopped by the test")


def test_event_expiry_handles_failure_late_events_and_file_replay(spark, warehouse):
    cutoff = date(2024, 3, 2)
    event_times = [datetime(2024, 3, 1, 23, 59, 59), datetime(2024, 3, 2), None]
    initial_df = make_daily_batch(
        spark,
        1,
        [
            make_log_line(1, "Buy?item_id=5", preference, event_time)
            for preference, event_time in zip((1, 2, 4), event_times)
        ],
    )
    late_df = make_daily_batch(
        spark,
        9,
        [
            make_log_line(1, "Buy?item_id=5", 8, event_times[0]),
            make_log_line(1, "Login", 3, None),
        ],
    )
    appends.append_log_files(initial_df, warehouse)
    with pytest.raises(OSError):
        retention.expire_events(
            FailBeforeEmptyingPartitions(spark, warehouse.root), cutoff
        )
    assert sorted_rows(retention.expired_and_retained_totals(warehouse)) == [
        (1, 5, "Buy", 2, 5, 1, 2)
    ]
    for batch_df in (late_df, initial_df):
        appends.append_log_files(batch_df, warehouse)
        retention.expire_events(warehouse, cutoff)
    expected = [(1, 5, "Buy", 3, 13, 1, 2), (1, None, "Login", 0, 0, 1, 3)]
    assert sorted_rows(retention.expired_and_retained_totals(warehouse)) == expected
    assert sorted_rows(warehouse.read(appends.DAILY_LOG).select("preference")) == [
        (2,),
        (3,),
    ]
