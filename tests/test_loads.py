import dataclasses
import uuid
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from cartloom.plans import feeds, loads, tables
from cartloom.plans.loads import BOOTSTRAP, DAILY, InputFiles, Loader, summarize_table
from cartloom.recommend.similarity import Thresholds
from cartloom.storage.catalog import Catalog
from cartloom.storage.database import Database
from cartloom.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    with_failing_task,
    parquet_file_mtimes,
    make_df,
    make_log_line,
    sorted_rows,
    write_file,
)

THRESHOLDS = Thresholds(min_score=0.96, min_pairs=0)
EXPECTED_RECOMMENDATIONS = [(1, 11, 12, None, None), (2, 12, None, None, None)]
EXPECTED_ROW_COUNTS = {
    "usersData": 1,
    "itemsData": 2,
    "ratingData": 4,
    "recommendData": 2,
    "logsData": 4,
}


@pytest.fixture
def inputs(tmp_path):
    """Create synthetic input files, including one malformed log line."""
    visits = [
        make_log_line(user, f"View?item_id={item}")
        for user, item in ((1, 10), (2, 11), (3, 12))
    ]
    return InputFiles(
        write_file(
            tmp_path / "shop.log",
            "\n".join([*visits, "cut off", make_log_line(1, "search?q=tea")]),
        ),
        write_file(
            tmp_path / "ratings.tsv",
            "5\t10\t4\t2024-01-01\n5\t11\t\t\n5\t12\t9\t2024-01-02\n\t\t\t\n",
        ),
        write_file(
            tmp_path / "users.csv",
            'ID,username,name,sex,address,mail,birthdate\n1,a,A,F,"Road\nTown",,\n',
        ),
        write_file(
            tmp_path / "items.csv",
            "ID,Name,Price,Category\r\n10,Cup,20,Tea\r\n11,Pot,,Tea\r\n",
        ),
    )


def get_row_counts(target):
    return {table.name: target.read(table).count() for table in tables.ALL}


class FailOnceOnTableWrite(Warehouse):
    """Warehouse that injects a task failure into the next write to ``table``."""

    table = None

    def replace(self, table, df):
        if table == self.table:
            self.table, df = None, with_failing_task(df)
        super().replace(table, df)


@pytest.mark.parametrize("kind", ["warehouse", "catalog", "database"])
def test_scheduled_load_bootstraps_all_tables_then_refreshes_daily_tables(
    spark, inputs, warehouse, tmp_path, kind
):
    db_name = f"test{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {db_name}")
    embedded_db = Database(
        spark, f"jdbc:derby:memory:{db_name};create=true", connections=2
    )
    target = {
        "warehouse": warehouse,
        "catalog": Catalog(spark, db_name),
        "database": embedded_db,
    }[kind]

    (first_run,) = Loader(spark, inputs, target, warehouse, THRESHOLDS).scheduled(
        retries=0
    )
    assert (first_run.branch, first_run.written, get_row_counts(target)) == (
        BOOTSTRAP,
        tables.ALL,
        EXPECTED_ROW_COUNTS,
    )
    assert_same_rows(target.read(tables.RECOMMENDATIONS), EXPECTED_RECOMMENDATIONS)
    assert sorted_rows(target.read(tables.USERS).select("address")) == [("Road\nTown",)]
    assert sorted_rows(summarize_table(target, tables.LOGS)) == [("logsData", 4, 3, 3)]
    assert sorted_rows(warehouse.read(feeds.ACCESS_LOG.quarantine)) == [
        (None, "cut off", "too_short")
    ]

    next_log = write_file(
        tmp_path / "next.log",
        make_log_line(8, "Buy?item_id=10") + "\n" + make_log_line(9, "Buy?item_id=12"),
    )
    (second_run,) = Loader(
        spark, InputFiles(next_log, inputs.ratings), target, warehouse, THRESHOLDS
    ).scheduled(retries=0)
    assert (second_run.branch, second_run.written) == (DAILY, tables.DAILY)
    assert get_row_counts(target) == {**EXPECTED_ROW_COUNTS, "recommendData": 1}
    assert sorted_rows(target.read(tables.RECOMMENDATIONS)) == [
        (8, 12, None, None, None)
    ]


@pytest.mark.parametrize("table", tables.ALL, ids=lambda table: table.name)
def test_retry_completes_failed_bootstrap_load(spark, inputs, warehouse, table):
    target = FailOnceOnTableWrite(spark, warehouse.root)
    target.table = table
    failed_attempt, retry_attempt = Loader(
        spark, inputs, target, warehouse, THRESHOLDS
    ).scheduled(retry_delay=0)
    assert (
        "stopped by the test" in str(failed_attempt.error)
        and failed_attempt.written == ()
    )
    assert (retry_attempt.branch, retry_attempt.error, get_row_counts(target)) == (
        BOOTSTRAP,
        None,
        EXPECTED_ROW_COUNTS,
    )


def run_load_with_log_write_failure(
    spark, inputs, warehouse, monkeypatch, before_retry
):
    """Fail a bootstrap load on the log table write, call ``before_retry(target)``, retry and return the target."""
    target = FailOnceOnTableWrite(spark, warehouse.root)
    target.table = tables.LOGS
    monkeypatch.setattr(
        loads, "time", SimpleNamespace(sleep=lambda _: before_retry(target))
    )
    failed_attempt, retry_attempt = Loader(
        spark, inputs, target, target, THRESHOLDS
    ).scheduled()
    assert failed_attempt.error and retry_attempt.written == tables.ALL
    return target


def test_retry_does_not_reparse_inputs_or_rewrite_completed_tables(
    spark, inputs, warehouse, tmp_path, monkeypatch
):
    # Synthetic log with a duplicate line, a line without an item, an empty line and a malformed line.
    lines = [
        *[make_log_line(1, "View?item_id=10")] * 2,
        make_log_line(2, "Buy?item_id=11"),
        make_log_line(3, "?"),
        "",
        "cut off",
    ]
    read_spy = Mock(wraps=feeds.ACCESS_LOG.read)
    recommend_spy = Mock(wraps=loads.event_recommendations)
    mtimes_before_retry = set()
    monkeypatch.setattr(loads, "event_recommendations", recommend_spy)
    log_path = write_file(tmp_path / "odd.log", "\n".join(lines))
    feed = dataclasses.replace(feeds.ACCESS_LOG, read=read_spy)
    inputs = dataclasses.replace(inputs, log=log_path, log_feed=feed)
    run_load_with_log_write_failure(
        spark,
        inputs,
        warehouse,
        monkeypatch,
        lambda _: mtimes_before_retry.update(parquet_file_mtimes(warehouse.root)),
    )

    rewritten_tables = {
        path.relative_to(warehouse.root).parts[0]
        for path, _ in parquet_file_mtimes(warehouse.root) - mtimes_before_retry
    }
    assert (read_spy.call_count, recommend_spy.call_count, rewritten_tables) == (
        1,
        1,
        {tables.LOGS.name, loads.INITIAL_LOAD_MARKER.name},
    )
    expected_events = [
        (1, "View", 3, 10),
        (1, "View", 3, 10),
        (2, "Buy", 3, 11),
        (3, "", 3, None),
    ]
    assert (
        sorted_rows(warehouse.read(tables.LOGS).drop("event_time")) == expected_events
    )
    assert sorted_rows(warehouse.read(feed.quarantine).select("raw_line")) == [
        ("",),
        ("cut off",),
    ]
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS


@pytest.mark.parametrize(
    "name, recommended", [("first.log", [7]), ("second.log", [1, 7])]
)
def test_retry_restarts_load_when_input_files_change(
    spark, inputs, warehouse, tmp_path, monkeypatch, name, recommended
):
    def write_log(file_name, user):
        lines = [make_log_line(user, f"View?item_id={item}") for item in (10, 11)]
        write_file(tmp_path / "logs" / "web-1" / file_name, "\n".join(lines))

    write_log("first.log", 1)
    inputs = dataclasses.replace(inputs, log=str(tmp_path / "logs" / "web-*"))
    run_load_with_log_write_failure(
        spark, inputs, warehouse, monkeypatch, lambda _: write_log(name, 7)
    )
    assert sorted_rows(warehouse.read(tables.RECOMMENDATIONS)) == [
        (user, 11, None, None, None) for user in recommended
    ]
    assert sorted_rows(warehouse.read(tables.LOGS).select("user_id").distinct()) == [
        (user,) for user in recommended
    ]


def test_retry_rewrites_tables_missing_from_target(
    spark, inputs, warehouse, tmp_path, monkeypatch
):
    def simulate_data_loss(target):
        target.root = str(tmp_path / "empty")

    target = run_load_with_log_write_failure(
        spark, inputs, warehouse, monkeypatch, simulate_data_loss
    )
    assert (
        get_row_counts(target) == EXPECTED_ROW_COUNTS
        and target.read(feeds.ACCESS_LOG.quarantine).count() == 1
    )


def test_failed_daily_load_preserves_existing_recommendations(spark, inputs, warehouse):
    target = FailOnceOnTableWrite(spark, warehouse.root)
    loader = Loader(spark, inputs, target, warehouse, THRESHOLDS)
    loader.run(DAILY)
    target.table = tables.RECOMMENDATIONS
    with pytest.raises(Exception, match="stopped by the test"):
        loader.run(DAILY)
    assert_same_rows(target.read(tables.RECOMMENDATIONS), EXPECTED_RECOMMENDATIONS)


def test_selects_daily_load_when_target_has_only_users_table(spark, inputs, warehouse):
    warehouse.replace(tables.USERS, make_df(spark, tables.USERS.schema, []))
    assert Loader(spark, inputs, warehouse, warehouse).due_branch() == DAILY


def test_raises_last_error_when_retries_are_exhausted(
    spark, inputs, warehouse, tmp_path, caplog
):
    loader = Loader(
        spark,
        dataclasses.replace(inputs, log=str(tmp_path / "late.log")),
        warehouse,
        warehouse,
    )
    with pytest.raises(AnalysisException, match="late.log"):
        loader.scheduled(retry_delay=0)
    assert "Attempt 2 at the bootstrap load failed" in caplog.text


def test_missing_arguments_are_not_retried(spark, inputs, warehouse, caplog):
    loader = Loader(
        spark, dataclasses.replace(inputs, users=None), warehouse, warehouse
    )
    with pytest.raises(ValueError, match="first load"):
        loader.scheduled(retry_delay=0)
    assert "Attempt 2" not in caplog.text


def test_daily_load_accepts_csv_action_log(spark, inputs, warehouse, tmp_path):
    lines = [
        "ID,Action,Access_path,timestamp,preference,ItemID",
        "1,Buy,etc,,2,10",
        "2,,etc,,1,11",
        "3,View,etc,,4,12",
    ]
    log_path = write_file(
        tmp_path / "log.csv", "\n".join([*lines, ",View,etc,,4,10", "4,View,etc,,,10"])
    )
    Loader(
        spark,
        InputFiles(log_path, inputs.ratings, log_feed=feeds.ACTION_LOG),
        warehouse,
        warehouse,
        THRESHOLDS,
    ).run(DAILY)
    assert_same_rows(warehouse.read(tables.RECOMMENDATIONS), EXPECTED_RECOMMENDATIONS)
