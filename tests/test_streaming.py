"""Tests for streaming jobs, using synthetic data. Each job is restarted for every daily input file."""

import functools
import random
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from cartloom.plans.partner_lists import PARTNER_LISTS
from cartloom.sources import action_log, files
from cartloom.storage.warehouse import Warehouse
from cartloom.streaming import carts, events, live_ratings, sessions, windows
from cartloom.streaming.output import StreamOutput, wait_for
from tests.support import (
    assert_same_rows,
    format_log_time,
    executed_plan,
    make_df,
    make_log_line,
    sorted_rows,
    session_settings,
    write_file,
)

FUTURE_TIMESTAMP = datetime(2090, 1, 1)


def at(day, hour=0, minute=0, second=0):
    return datetime(2024, 3, day, hour, minute, second)


def make_action_line(user, action_type, event_time, item=1):
    return f"{user},{action_type},direct,{format_log_time(event_time) if event_time else 'never'},1,{item}"


def read_without_partition_columns(warehouse, table):
    return warehouse.read(table).drop(*table.partition_by)


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a runner that writes a file for each given day in March, runs the job after each, and reads the result table."""
    input_dir = tmp_path / "inbox"

    def run_daily_batches(job, table, lines_by_day, csv=False):
        for day, lines in lines_by_day.items():
            header = [",".join(action_log.HEADER)] if csv else []
            write_file(
                input_dir / f"file_date=2024-03-{day:02}" / "part",
                "\n".join(header + lines) + "\n",
            )
            read_stream = action_log.stream_files if csv else files.stream_lines
            wait_for(job(read_stream(spark, str(input_dir)), StreamOutput(warehouse)))
        return read_without_partition_columns(warehouse, table)

    return run_daily_batches


def test_ingest_appends_events_once_and_quarantines_malformed_lines(run, warehouse):
    line = make_log_line(1, "View?item_id=5", 2, at(1))
    epoch = datetime(1970, 1, 1)
    result_df = run(
        events.ingest,
        events.EVENTS,
        {1: [line, line, "cut off"], 9: [make_log_line(2, "search?q=a", 1, epoch)]},
    )
    assert_same_rows(
        result_df, [(1, "View", 2, 5, at(1))] * 2 + [(2, "search", 1, None, epoch)]
    )
    assert sorted_rows(warehouse.read(events.MALFORMED_LINES)) == [
        (date(2024, 3, 1), "cut off", "too_short")
    ]


def test_running_stream_discovers_files_in_initially_empty_directory(
    spark, tmp_path, warehouse
):
    (tmp_path / "inbox").mkdir()
    queries = events.ingest(
        files.stream_lines(spark, str(tmp_path / "inbox")),
        StreamOutput(warehouse, "1 second"),
    )
    try:
        write_file(tmp_path / "upload" / "part", make_log_line(1, "View"))
        (tmp_path / "upload").rename(tmp_path / "inbox" / "file_date=2024-03-01")
        queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert warehouse.read(events.EVENTS).count() == 1


def test_recommend_joins_events_to_stored_partner_lists(spark, run, warehouse):
    warehouse.replace(
        PARTNER_LISTS, make_df(spark, PARTNER_LISTS.schema, [(5, [9, 6])])
    )
    lines_by_day = {
        1: [
            make_log_line(1, "View?item_id=5", time=at(1)),
            make_log_line(1, "View?item_id=6"),
            make_log_line(1, "Login"),
        ]
    }
    result_df = run(
        events.recommend,
        events.LIVE_RECOMMENDATIONS,
        {**lines_by_day, 2: [make_log_line(2, "Buy?item_id=5", time=None)]},
    )
    assert_same_rows(result_df, [(1, 5, at(1), [9, 6]), (2, 5, None, [9, 6])])


def test_recommend_uses_skew_join_for_hot_item(
    spark, run, warehouse, many_tasks, monkeypatch
):
    warehouse.replace(
        PARTNER_LISTS,
        make_df(
            spark, PARTNER_LISTS.schema, [(item, [item + 1]) for item in range(100)]
        ),
    )
    visits = [(user, 7 if user % 3 else user % 100) for user in range(6000)]
    plans = []
    original_replace_partitions = Warehouse.replace_partitions

    def capture_plan_and_write(self, table, df):
        plans.append(executed_plan(df))
        original_replace_partitions(self, table, df)

    monkeypatch.setattr(Warehouse, "replace_partitions", capture_plan_and_write)
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with session_settings(spark, small_partition_settings):
        lines = [
            make_log_line(user, f"View?item_id={item}", time=at(1))
            for user, item in visits
        ]
        result_df = run(events.recommend, events.LIVE_RECOMMENDATIONS, {1: lines})
    assert_same_rows(
        result_df, [(user, item, at(1), [item + 1]) for user, item in visits]
    )
    assert "skew=true" in plans[0] and "Broadcast" not in plans[0]


def test_drops_duplicates_regardless_of_lateness(run):
    line = make_log_line(1, "View", time=at(1))
    no_timestamp_line = make_log_line(2, "View", time=None)
    case_variant = line.replace("View", "view")
    lines_by_day = {
        1: [line, line, no_timestamp_line, "cut off"],
        30: [line, no_timestamp_line, case_variant],
    }
    first_day = date(2024, 3, 1)
    last_day = date(2024, 3, 30)
    expected = [
        (line, first_day, 1, at(1)),
        (no_timestamp_line, first_day, 2, None),
        (case_variant, last_day, 1, at(1)),
    ]
    assert_same_rows(
        run(events.drop_copies, events.DEDUPLICATED_LINES, lines_by_day), expected
    )


def test_weighted_ratings_accumulate_across_restarts(run):
    lines_by_day = {
        5: [
            make_log_line(1, "Buy?item_id=5", 4, at(5)),
            make_log_line(2, "View?item_id=5", 1, None),
            make_log_line(1, "Login"),
        ],
        20: [make_log_line(1, "AddtoCart?item_id=5", 3, at(1))] * 2,
    }
    result_df = run(
        live_ratings.keep_weighted_ratings, live_ratings.WEIGHTED_RATINGS, lines_by_day
    )
    assert_same_rows(result_df, [(1, 5, 8.8, 3, at(5)), (2, 5, 0.2, 1, None)])


def test_weighted_ratings_batch_is_written_once(run, warehouse, monkeypatch):
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def capture_path_and_write(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_path_and_write)
    run(
        live_ratings.keep_weighted_ratings,
        live_ratings.WEIGHTED_RATINGS,
        {5: [make_log_line(1, "Buy?item_id=5")]},
    )
    assert written_paths == [warehouse.declare(live_ratings.WEIGHTED_RATINGS)]


def test_weighted_ratings_ignore_batches_without_item_visits(run, warehouse):
    run_job = functools.partial(
        run, live_ratings.keep_weighted_ratings, live_ratings.WEIGHTED_RATINGS
    )
    non_visit_lines = ["", "cut off", make_log_line(1, "Login")]
    assert (
        sorted_rows(run_job({1: non_visit_lines}))
        == []
        == warehouse.partitions(live_ratings.WEIGHTED_RATINGS)
    )
    visits_by_day = {
        day: [make_log_line(1, "Buy?item_id=5", 1, at(day))] * 2 for day in (2, 3, 5)
    }
    assert_same_rows(
        run_job({2: visits_by_day[2], 3: visits_by_day[3], 4: non_visit_lines}),
        [(1, 5, 4.0, 4, at(3))],
    )
    assert_same_rows(run_job({5: visits_by_day[5]}), [(1, 5, 6.0, 6, at(5))])


def test_item_averages_use_latest_rating_per_user(run, warehouse):
    lines_by_day = {
        1: [
            "1\t5\t2\t2024-03-01",
            "2\t5\t3\t2024-03-01",
            "3\t5\t5\t",
            "1\t6\t4\t2024-03-01",
            "bad",
        ],
        2: ["1\t5\t5\t2024-02-01", "2\t5\t4\t2024-03-01", "3\t5\t1\t2020-01-01"],
    }
    result_df = run(
        live_ratings.keep_item_averages, live_ratings.ITEM_AVERAGES, lines_by_day
    )
    assert_same_rows(result_df, [(5, 3, 7, 7 / 3), (6, 1, 4, 4.0)])
    assert sorted_rows(warehouse.read(live_ratings.INVALID_LINES)) == [
        (date(2024, 3, 1), "bad")
    ]


def test_bucketing_ratings_reduces_state_row_count(spark, tmp_path, warehouse):
    lines = [
        f"{user}\t{item}\t{item}\t2024-03-01\n"
        for user in range(5000)
        for item in (1, 2, 3, 4)
    ]
    write_file(tmp_path / "inbox" / "file_date=2024-03-01" / "part", "".join(lines))
    stream_df = files.stream_lines(spark, str(tmp_path / "inbox"))
    queries = live_ratings.keep_item_averages(stream_df, StreamOutput(warehouse))
    wait_for(queries)
    assert sorted_rows(warehouse.read(live_ratings.ITEM_AVERAGES)) == [
        (n, 5000, 5000 * n, n) for n in (1, 2, 3, 4)
    ]
    assert 0 < queries[0].lastProgress.stateOperators[0].numRowsUpdated < len(lines) / 4


def test_ratings_in_same_bucket_are_updated_independently(spark, run):
    rng = random.Random(6)
    users = [1, 2, 2**59, 2**59 + 1]
    dates = ["", "1969-12-31", "2024-01-01", "2024-02-01"]
    rows = [
        (rng.choice(users), rng.randint(1, 9), rng.choice(dates), rng.randint(1, 5))
        for _ in range(90)
    ]
    lines = [f"{user}\t{item}\t{rating}\t{day}" for user, item, day, rating in rows]
    latest_ratings = {}
    for user, item, _, rating in sorted(rows):
        latest_ratings.setdefault(item, {})[user] = rating
    job = functools.partial(live_ratings.keep_item_averages, buckets=2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = run(job, live_ratings.ITEM_AVERAGES, {1: lines[:50], 2: lines[40:]})
    totals = [
        (item, len(user_ratings), sum(user_ratings.values()))
        for item, user_ratings in latest_ratings.items()
    ]
    assert_same_rows(
        result_df,
        [(item, count, total, total / count) for item, count, total in totals],
    )


def test_large_bucket_emits_deltas_once_per_file(spark, run):
    class DeltaCountingOutput(StreamOutput):
        def maintain(self, result, df, process_batch, **options):
            def count_and_process(batch_df, batch_id):
                delta_counts.append(batch_df.count())
                process_batch(batch_df, batch_id)

            return super().maintain(result, df, count_and_process, **options)

    def start_job(lines_df, output):
        return live_ratings.keep_item_averages(
            lines_df, DeltaCountingOutput(output.warehouse), buckets=1
        )

    delta_counts = []
    lines = [
        f"{user}\t5\t{1 + year % 5}\t{year}-03-01"
        for year in range(1900, 2000)
        for user in range(10)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        result_df = run(
            start_job, live_ratings.ITEM_AVERAGES, {1: lines[:520], 2: lines[520:]}
        )
    assert_same_rows(result_df, [(5, 10, 50, 5.0)])
    assert delta_counts == [10, 10]


@pytest.mark.parametrize("users", [20, 23])
def test_chunked_packing_preserves_all_ratings(spark, run, monkeypatch, users):
    monkeypatch.setattr(live_ratings, "_RATINGS_PACKED_AT_ONCE", 10)
    lines_by_day = {1: ["bad"], 2: [f"{2**59 + user}\t5\t3\t" for user in range(users)]}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result_df = run(
            functools.partial(live_ratings.keep_item_averages, buckets=3),
            live_ratings.ITEM_AVERAGES,
            lines_by_day,
        )
    assert_same_rows(result_df, [(5, users, 3 * users, 3.0)])


def test_late_errors_trigger_alert_despite_future_timestamps(run, warehouse):
    error_line, ok_line, future_line = (
        make_log_line(1, "View", time=t, status=s)
        for t, s in ((at(1), 500), (at(1), 200), (FUTURE_TIMESTAMP, 500))
    )
    lines_by_day = {
        1: [error_line, error_line, *[ok_line] * 12, future_line],
        3: [error_line, future_line],
        4: [error_line],
    }
    result_df = run(windows.watch_server_errors, windows.SERVER_HOURS, lines_by_day)
    assert_same_rows(
        result_df,
        [("web-1", at(1), 15, 3, True), ("web-1", FUTURE_TIMESTAMP, 2, 2, False)],
    )
    assert sorted_rows(warehouse.read(windows.TOO_LATE_LINES)) == [
        (date(2024, 3, 4), error_line)
    ]


def test_hourly_metrics_include_out_of_order_files(run):
    lines_by_day = {
        day: [
            make_log_line(1, "View", time=at(day)),
            make_log_line(1, "View", time=at(day - 1)),
        ]
        for day in (20, 21, 2)
    }
    counts_by_day = {1: 1, 2: 1, 19: 1, 20: 2, 21: 1}
    expected = [
        ("web-1", at(day), count, 0, False) for day, count in counts_by_day.items()
    ]
    assert_same_rows(
        run(windows.watch_server_errors, windows.SERVER_HOURS, lines_by_day), expected
    )


def test_rankings_include_out_of_order_files(run):
    lines_by_day = {
        day: [make_action_line(1, "View", at(day, 18), day)] for day in (20, 21, 2)
    }
    expected = [
        (at(day, hour), 1, day, 1) for day in lines_by_day for hour in (0, 6, 12, 18)
    ]
    assert_same_rows(
        run(windows.rank_popular_items, windows.POPULAR_ITEMS, lines_by_day, csv=True),
        expected,
    )


def test_late_action_reranks_all_four_sliding_windows(run):
    lines_by_day = {
        2: [
            make_action_line(1, "View", at(2, 5, 59, 59), 7),
            make_action_line("", "", at(2, 6), 8),
            make_action_line(1, "View", None, 7),
        ],
        4: [make_action_line(1, "View", at(2), 9)] * 2
        + [make_action_line(1, "View", at(1, 23), 6)],
    }
    rankings = {
        at(1, 6): [9, 7],
        at(1, 12): [9, 7],
        at(1, 18): [9, 7],
        at(2): [9, 7, 8],
        at(2, 6): [8],
    }
    for window_start in (at(1, 12), at(1, 18)):
        rankings[window_start].append(8)
    expected = [
        (window_start, rank, item, 1 + (item == 9))
        for window_start, items in rankings.items()
        for rank, item in enumerate(items, 1)
    ]
    assert_same_rows(
        run(windows.rank_popular_items, windows.POPULAR_ITEMS, lines_by_day, csv=True),
        expected,
    )


def test_late_action_merges_sessions_across_midnight(run):
    long_session_lines = [
        make_action_line(3, "View", at(day, hour, minute))
        for day in (1, 2)
        for hour in range(24)
        for minute in (0, 30)
    ]
    lines_by_day = {
        2: [
            make_action_line(1, "View", at(1, 23, 20)),
            make_action_line(1, "Buy", at(2, 0, 20)),
            make_action_line(2, "View", at(2, 9)),
            *long_session_lines,
        ],
        3: [
            make_action_line(1, "View", at(1, 23, 50)),
            make_action_line(2, "View", at(2, 9, 30, 1)),
        ],
        5: [
            make_action_line(3, "Buy", at(3)),
            make_action_line(1, "View", at(2, 0, 30)),
        ],
    }
    expected = [
        (1, at(1, 23, 20), at(2, 0, 20), 3, 1),
        (2, at(2, 9), at(2, 9), 1, 0),
        (2, at(2, 9, 30, 1), at(2, 9, 30, 1), 1, 0),
        (3, at(1), at(3), 97, 1),
    ]
    assert_same_rows(
        run(sessions.keep_sessions, sessions.SESSIONS, lines_by_day, csv=True), expected
    )


def test_purchases_match_cart_events_regardless_of_arrival_order(run):
    cart_line = make_action_line(1, "AddtoCart", at(2, 10))
    lines_by_day = {
        2: [
            cart_line,
            cart_line,
            make_action_line(1, "AddtoCart", at(2, 9, 59, 59)),
            make_action_line(2, "Buy", at(2, 5)),
        ],
        3: [
            make_action_line(1, "Buy", at(3, 10)),
            make_action_line(1, "Buy", at(3, 9), item=2),
            make_action_line(2, "AddtoCart", at(1, 23)),
        ],
    }
    expected = [
        (1, 1, at(2, 10), at(3, 10)),
        (1, 1, at(2, 9, 59, 59), None),
        (2, 1, at(1, 23), at(2, 5)),
    ]
    assert_same_rows(
        run(carts.match_carts, carts.CONVERSIONS, lines_by_day, csv=True), expected
    )


@pytest.mark.parametrize(
    "job, table, lines",
    [
        (events.drop_copies, events.DEDUPLICATED_LINES, [make_log_line(1, "View")]),
        (
            live_ratings.keep_weighted_ratings,
            live_ratings.WEIGHTED_RATINGS,
            [make_log_line(1, "View?item_id=5")],
        ),
        (
            live_ratings.keep_item_averages,
            live_ratings.ITEM_AVERAGES,
            ["1\t5\t2\t2024-03-01"],
        ),
        (
            sessions.keep_sessions,
            sessions.SESSIONS,
            [
                make_action_line(1, "Buy", at(1, 23, 50)),
                make_action_line(1, "Buy", at(2)),
            ],
        ),
    ],
    ids=["distinct lines", "weighted ratings", "item averages", "sessions"],
)
def test_batch_replay_is_idempotent(run, job, table, lines):
    class FailAfterWrite(StreamOutput):
        def maintain(self, result, df, process_batch, **options):
            def process_and_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                written_rows.extend(
                    sorted_rows(read_without_partition_columns(self.warehouse, table))
                )
                raise OSError("stopped by the test")

            return super().maintain(result, df, process_and_fail, **options)

    written_rows, csv = [], table == sessions.SESSIONS
    with pytest.raises(Exception, match="stopped by the test"):
        run(
            lambda df, output: job(df, FailAfterWrite(output.warehouse)),
            table,
            {2: lines},
            csv,
        )
    assert written_rows
    assert_same_rows(run(job, table, {2: lines}, csv), written_rows)
