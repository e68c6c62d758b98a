"""Tests for the source file formats. All lines and records, including the malformed ones, are synthetic."""

import calendar
import itertools
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartloom.functions.times import parse_bracketed_timestamp
from cartloom.plans import feeds
from cartloom.sources import (
    access_log,
    action_log,
    csv_records,
    files,
    ratings,
    records,
)
from cartloom.sources.shop import Shop
from tests.support import (
    assert_same_rows,
    make_df,
    make_log_line,
    sorted_rows,
    session_settings,
    write_file,
)


def make_raw_lines_df(spark, *lines):
    return make_df(spark, "raw_line string", [(line,) for line in lines])


def test_event_time_is_converted_to_utc(spark):
    line = make_log_line(
        2**40, "Buy?item_id=007&quantity=2", 4, datetime(2024, 3, 1, 5), "+0900"
    )
    events_df = access_log.parse_events(make_raw_lines_df(spark, line))
    actual_df = events_df.select(
        "user_id",
        "action_type",
        "preference",
        "item_id",
        "quantity",
        "event_time",
        "local_hour",
    )
    assert sorted_rows(actual_df) == [
        (2**40, "Buy", 4, 7, 2, datetime(2024, 2, 29, 20), 5)
    ]


def test_timestamp_parsing_matches_strptime(spark):
    def parse_with_strptime(timestamp):
        try:
            return int(
                datetime.strptime(timestamp, "[%d/%b/%Y:%H:%M:%S %z]").timestamp()
            )
        except ValueError:
            return None

    days = ("00", "01", "29", "31")
    years = ("0001", "1900", "2000", "9999")
    utc_offsets = ("+0000", "-0030", "+1800")
    combinations = itertools.product(
        days, calendar.month_abbr[1:], years, ("00:00:00", "23:58:59"), utc_offsets
    )
    timestamps = ["[{}/{}/{}:{} {}]".format(*parts) for parts in combinations]
    parsed_df = make_raw_lines_df(spark, *timestamps).withColumn(
        "seconds", F.unix_seconds(parse_bracketed_timestamp(F.col("raw_line")))
    )
    assert_same_rows(
        parsed_df,
        [(timestamp, parse_with_strptime(timestamp)) for timestamp in timestamps],
    )


def test_multi_word_search_term_does_not_shift_later_fields(spark):
    events_df = access_log.parse_events(
        make_raw_lines_df(spark, make_log_line(1, "search?q=tea  pot", status=404))
    )
    actual_df = events_df.select(
        "action_type",
        "item_id",
        "search_term",
        "http_status",
        "server_name",
        "user_agent",
    )
    assert sorted_rows(actual_df) == [
        ("search", None, "tea  pot", 404, "web-1", "Browser/1.0 (made up)")
    ]


def test_malformed_line_gets_first_matching_rejection_reason(spark):
    reason_by_line = {
        "": "too_short",
        make_log_line("ID", "View", "x"): "bad_user",
        make_log_line(1, "View", "x"): "bad_preference",
    }
    raw_df = make_raw_lines_df(
        spark, *reason_by_line, make_log_line(1, "View", time=None)
    )
    assert_same_rows(
        feeds.ACCESS_LOG.rejected(raw_df).drop("file_date"), reason_by_line.items()
    )
    assert sorted_rows(
        access_log.parse_events(raw_df).select("user_id", "event_time")
    ) == [(1, None)]


@pytest.mark.parametrize(
    "feed, table", [(feeds.ACCESS_LOG, "access_log"), (feeds.ACTION_LOG, "action_log")]
)
def test_single_pass_split_matches_separate_accepted_and_rejected_passes(
    spark, odd_shop, feed, table
):
    raw_df = Shop(spark, odd_shop).table(table)
    accepted_df, rejected_df = feed.split(raw_df, feed.table.columns)
    assert_same_rows(accepted_df, feed.accepted(raw_df).select(feed.table.columns))
    assert_same_rows(rejected_df, feed.rejected(raw_df))
    assert accepted_df.count() + rejected_df.count() == raw_df.count()


def test_parse_and_render_round_trip(spark):
    pre_epoch_line = make_log_line(
        6, "View?item_id=8", time=datetime(1969, 3, 9, 1, 2, 3)
    )
    raw_df = make_raw_lines_df(
        spark, make_log_line(5, "Buy?item_id=7&quantity=2"), pre_epoch_line
    )
    assert_same_rows(access_log.render_lines(access_log.parse_events(raw_df)), raw_df)


def test_only_lf_and_crlf_are_line_terminators(spark, tmp_path):
    path = write_file(tmp_path / "log", "one\r\n\ntwo\rstill two\nlast")
    assert_same_rows(
        files.read_lines(spark, path), [("one",), ("",), ("two\rstill two",), ("last",)]
    )


def test_rating_files_round_trip_preserves_all_rows(spark, odd_shop, tmp_path):
    ratings_df = Shop(spark, odd_shop).ratings
    ratings.write_files(ratings_df.limit(3), str(tmp_path / "out"))
    ratings.write_files(ratings_df, str(tmp_path / "out"))
    assert_same_rows(ratings.read_files(spark, str(tmp_path / "out")), ratings_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_action_log_ingest_casts_columns_and_quarantines_rows_without_user_id(
    spark, tmp_path, warehouse, line_end
):
    header = ",".join(action_log.HEADER)
    lines = [
        header,
        "1,Buy ,,10/Mar/2024:02:30:00,4,9",
        header,
        '2,"",etc,2024-03-10,,',
        "3,View,etc,2024-02-30,1,9",
    ]
    path = write_file(tmp_path / "log.csv", line_end.join(lines) + line_end)
    loaded_df = feeds.ACTION_LOG.ingest(feeds.ACTION_LOG.read(spark, path), warehouse)
    assert sorted_rows(loaded_df) == [
        (1, "Buy ", None, datetime(2024, 3, 10, 2, 30), True, 4, 9),
        (2, None, "etc", datetime(2024, 3, 10), False, None, None),
        (3, "View", "etc", None, None, 1, 9),
    ]
    assert sorted_rows(
        warehouse.read(feeds.ACTION_LOG.quarantine).select("action_type")
    ) == [("Action",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_multiline_records_and_quarantines_invalid_records_unchanged(
    spark, tmp_path, warehouse, line_end
):
    invalid_records = [
        "ID,Name,Price,Category",
        "7",
        '8,"short, and\nsplit",10',
        "9,long,10,Tea,more",
    ]
    valid_records = ['1,"a ""b"",\nc\\",-10, Tea ', '002,"",1.5,']
    path = write_file(
        tmp_path / "items.csv",
        line_end.join([*invalid_records[:2], *valid_records, *invalid_records[2:]])
        + line_end,
    )
    loaded_df = feeds.ITEMS.ingest(feeds.ITEMS.read(spark, path), warehouse)
    assert sorted_rows(loaded_df) == [
        (1, 'a "b",\nc\\', -10, " Tea "),
        (2, None, None, None),
    ]
    assert_same_rows(
        warehouse.read(feeds.ITEMS.quarantine),
        [(None, record) for record in invalid_records],
    )


@pytest.mark.parametrize(
    "feed, rest", [(feeds.ITEMS, "10,Tea"), (feeds.USERS, 'Ann,F,"Road\nTown",,')]
)
def test_quarantines_only_the_line_with_an_unclosed_quote(
    spark, tmp_path, warehouse, feed, rest
):
    valid_records = [f"{record_id},name,{rest}" for record_id in range(1001)]
    malformed_line = '5000,"never closed,10,Tea'
    path = write_file(
        tmp_path / "records.csv",
        "\n".join([valid_records[0], malformed_line, *valid_records[1:]]) + "\n",
    )
    assert feed.ingest(feed.read(spark, path), warehouse).count() == 1001
    assert sorted_rows(warehouse.read(feed.quarantine)) == [(None, malformed_line)]


def parse_records_sequentially(lines):
    """Yield records by consuming the fewest lines that form valid CSV, falling back to a single line."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^,"\n]*)'
    while lines:
        valid_line_counts = (
            n
            for n in range(1, len(lines) + 1)
            if re.fullmatch(
                f"{field_pattern}(?:,{field_pattern})*", "\n".join(lines[:n])
            )
        )
        line_count = next(valid_line_counts, 1)
        yield "\n".join(lines[:line_count])
        lines = lines[line_count:]


@pytest.mark.parametrize("split_bytes", [23, 10**6])
def test_record_boundaries_are_independent_of_input_split_size(
    spark, tmp_path, split_bytes
):
    fragments = [
        '"',
        '1,"',
        '",2',
        'a",3',
        '4,"b',
        'c","d',
        '5,"e""f"',
        '""',
        'x"y',
        "",
        "plain" * 6,
        "6,g",
    ]
    lines = random.Random(2).choices(fragments, k=200)
    write_file(tmp_path / "in" / "tangled", "\n".join(lines) + "\n")
    write_file(tmp_path / "in" / "plain", "a,b\nc,d\n")
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        records_df = csv_records.read_records(spark, str(tmp_path / "in")).select(
            "file_name", "record_id", "raw_record"
        )
        assert [record for _, _, record in sorted_rows(records_df)] == [
            "a,b",
            "c,d",
            *parse_records_sequentially(lines),
        ]


def test_large_action_log_file_is_read_into_multiple_partitions(spark, tmp_path):
    lines = [
        ",".join(action_log.HEADER),
        *(f"{user},View,etc,2024-03-01,1,5" for user in range(400)),
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        log_df = action_log.read_files(
            spark, write_file(tmp_path / "log.csv", "\n".join(lines))
        )
        user_ids, partition_ids = zip(
            *sorted_rows(log_df.select("user_id", F.spark_partition_id()))
        )
    assert user_ids == tuple(range(400)) and len(set(partition_ids)) > 4


def test_full_user_file_with_crlf_line_endings_preserves_multiline_addresses(
    spark, tmp_path
):
    text = (
        ",".join(records.USERS.header)
        + '\r\n1,ann,Ann A,F,"1 Road\nTown, X",a@mail.example,1990-01-31\r\n'
    )
    users_df = records.USERS.read_files(spark, write_file(tmp_path / "users.csv", text))
    assert sorted_rows(users_df) == [
        (1, "ann", "Ann A", "F", "1 Road\nTown, X", "a@mail.example", date(1990, 1, 31))
    ]


def test_quarantined_rows_get_file_date_from_partition_directory(
    spark, tmp_path, warehouse
):
    write_file(
        tmp_path / "in" / "file_date=2024-04-01" / "a",
        "1\t2\t5\tsoon\n\n1\t2\tfive\t2024-04-01\n",
    )
    loaded_df = feeds.RATINGS.ingest(
        feeds.RATINGS.read(spark, str(tmp_path / "in")), warehouse
    )
    assert sorted_rows(loaded_df) == [(1, 2, 5, None)]
    expected_quarantine = [
        (date(2024, 4, 1), line) for line in ("", "1\t2\tfive\t2024-04-01")
    ]
    assert_same_rows(warehouse.read(feeds.RATINGS.quarantine), expected_quarantine)
