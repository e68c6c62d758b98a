"""End-to-end CLI tests, from input files to warehouse tables. All input data is synthetic."""

import pytest

from cartloom import cli
from cartloom.plans import appends, merges, pair_counts, partner_lists, tables
from cartloom.sources.shop import Shop
from cartloom.streaming import events
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_log_line,
    sorted_rows,
    write_file,
)


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", warehouse.root], spark
    )


def test_exported_inputs_match_source_tables(spark, sample_shop, tmp_path):
    shop = Shop(spark, sample_shop)
    export_dir = tmp_path / "in"
    args = ["export-inputs", str(export_dir), "--data", sample_shop]
    cli.main(args, spark)
    assert_same_rows(
        spark.read.text(str(export_dir / "access_log")),
        shop.table("access_log").select("raw_line").fillna(""),
    )
    assert spark.read.text(str(export_dir / "ratings")).count() == shop.ratings.count()
    for name, df in (
        ("users", shop.users),
        ("items", shop.items),
        ("action_log", shop.table("action_log")),
    ):
        assert (
            len(
                spark.read.csv(
                    str(export_dir / name), header=True, multiLine=True, escape='"'
                ).collect()
            )
            == df.count()
        )
    with pytest.raises(FileExistsError):
        cli.main(args, spark)


def test_sql_raises_before_initial_load(run):
    with pytest.raises(LookupError, match="No table"):
        run("sql", "SELECT count(*) FROM usersData")


def test_daily_logs_populate_batch_tables_streaming_table_and_partner_lists(
    run, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    write_file(
        input_dir / "file_date=2024-03-01" / "log",
        "\n".join(make_log_line(1, f"View?item_id={n}") for n in (5, 6)),
    )
    run("ingest", "access-log", input_dir)
    run("append-log", input_dir, "--as-ratings")
    run("stream", "events", input_dir, "--max-files", 1)
    for table in (tables.LOGS, appends.DAILY_LOG, appends.ALL_RATINGS, events.EVENTS):
        assert sorted_rows(warehouse.read(table).select("user_id", "item_id")) == [
            (1, 5),
            (1, 6),
        ]
    run(
        "refresh-lists",
        input_dir,
        "--ratings",
        write_file(tmp_path / "ratings", "2\t5\t3\t\n2\t6\t3\t\n" * 32),
    )
    assert sorted_rows(warehouse.read(partner_lists.PARTNER_LISTS)) == [(5, [6])]


def test_daily_rating_files_increment_pair_counts(run, warehouse, tmp_path):
    write_file(
        tmp_path / "inbox" / "file_date=2024-03-01" / "ratings", "2\t6\t3\t\n" * 2
    )
    run(
        "refresh-pairs",
        tmp_path / "inbox",
        "--ratings",
        write_file(tmp_path / "ratings", "2\t5\t3\t\n"),
    )
    assert sorted_rows(
        warehouse.read(pair_counts.PAIR_COUNTS).select("item1", "item2", "pair_count")
    ) == [(5, 6, 2)]


def test_merge_upserts_last_record_of_latest_file(spark, run, tmp_path):
    write_file(
        tmp_path / "inbox" / "file_date=2024-03-01" / "items", "1,Cup,10,Tea\n" * 9
    )
    write_file(
        tmp_path / "inbox" / "file_date=2024-03-02" / "items",
        "1,Cup,30,Tea\n1,Cup,20,Tea\n",
    )
    run(
        "ingest",
        "items",
        write_file(tmp_path / "catalog", "1,Cup,5,Tea\n2,Pot,50,Tea\n"),
    )
    run("merge", "items", tmp_path / "inbox")
    run(
        "sql",
        f"SELECT item_id, price FROM {merges.ITEMS.table.name}",
        "--save",
        tmp_path / "prices",
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "prices"))) == [
        (1, 20),
        (2, 50),
    ]


def test_sql_reads_streaming_tables_after_zero_or_one_batch(spark, run, tmp_path):
    write_file(
        tmp_path / "inbox" / "file_date=2024-03-01" / "log",
        make_log_line(1, "Buy?item_id=5"),
    )
    for job in ("weighted-ratings", "item-averages"):
        run("stream", job, tmp_path / "inbox")
    table_names = ("weightedRatings", "itemAverages", "liveRejectedRatingLines")
    count_exprs = [f"(SELECT count(*) FROM {name}) AS {name}" for name in table_names]
    run("sql", f"SELECT {', '.join(count_exprs)}", "--save", tmp_path / "counts")
    assert sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [(1, 0, 1)]


def test_query_saves_full_result(spark, run, odd_shop, tmp_path):
    run(
        "query", "item_price_history", "--data", odd_shop, "--save", tmp_path / "result"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_reference_query(odd_shop, "item_price_history"),
    )
