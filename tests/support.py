"""Helpers for building test tables and comparing results. Datetimes are naive and interpreted as UTC."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.definitions import resolve_definition
from cartloom.sources.shop import SCHEMAS


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_shop(folder, **tables):
    """Write every shop table as Parquet and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_file(path, text):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def format_log_time(time):
    return time.strftime("%d/%b/%Y:%H:%M:%S")


def make_log_line(
    user,
    request,
    preference=3,
    time=datetime(2024, 3, 1, 12),
    zone="+0000",
    status=200,
    server="web-1",
):
    """Build a synthetic raw access log line."""
    timestamp = f"[{format_log_time(time)} {zone}]" if time else "[never +0000]"
    response = (
        f"{status} 512 https://shop.example/ {server} /page.html Browser/1.0 (made up)"
    )
    return f"10.0.0.1 - - {timestamp} {preference} {user} GET {request} HTTP/1.0 {response}"


def run_duckdb(shop_dir, sql):
    """Run SQL against the shop tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{shop_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(shop_dir, query_name):
    """Run the named query's reference SQL in DuckDB."""
    return run_duckdb(shop_dir, resolve_definition(query_name))


def sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to sorted tuples, using float columns as the last sort keys."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        tz_naive_columns = [
            c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        ]
        result = zip(*(column.to_pylist() for column in tz_naive_columns))
    rows = list(map(tuple, result))
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    sort_indices = sorted(
        range(len(rows[0]) if rows else 0), key=float_indices.__contains__
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def assert_same_rows(actual, expected):
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def parquet_file_mtimes(folder):
    """Return (path, modification time) pairs for all Parquet files under a directory."""
    return {(path, path.stat().st_mtime_ns) for path in Path(folder).rglob("*.parquet")}


def with_failing_task(df):
    """Return the DataFrame with an extra partition whose task raises an error."""
    error_col = F.raise_error(
        F.concat(F.lit("stopped by the test in task "), "id")
    ).alias(df.columns[0])
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(error_col),
        allowMissingColumns=True,
    )


def executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def track_shuffled_rows(spark):
    """Return a context manager yielding a list that is filled on exit with each stage's shuffle write row count."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_scanned_rows(spark):
    """Like ``track_shuffled_rows``, but count the rows that each stage read from files."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _track_stage_metric(spark, count_of):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts.extend(
        count_of(store.lastStageAttempt(stage_id))
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    )


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
