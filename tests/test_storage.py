import uuid
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartloom.plans import merges, tables
from cartloom.sources.shop import LINES_SCHEMA, Shop
from cartloom.storage import scratch
from cartloom.storage.catalog import Catalog
from cartloom.storage.database import SETTINGS_PREFIX, Database
from cartloom.storage.table import Table
from cartloom.storage.warehouse import (
    IncompleteTableError,
    Warehouse,
    distinct_partitions,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    with_failing_task,
    parquet_file_mtimes,
    make_df,
    sorted_rows,
    session_settings,
)

KEYED_TABLE = Table("keyed", "id bigint, text string", key=("id",))
PARTITIONED_TABLE = Table("daily", "id bigint, day date", partition_by=("day",))
VERSIONED_TABLE = Table(
    "versioned",
    "id bigint, text string, edition int",
    key=("id",),
    version=("edition",),
)


def get_input_files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def test_scratch_uses_shared_folder_and_cleans_up_temporary_results(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            retained_files = get_input_files(scratch.materialize(spark.range(3)))
            with scratch.temporary_results(spark):
                temp_files = get_input_files(scratch.materialize(spark.range(3)))
    assert all(path.is_relative_to(tmp_path) for path in retained_files | temp_files)
    assert all(path.exists() for path in retained_files) and not any(
        path.exists() for path in temp_files
    )


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(KEYED_TABLE)
    assert sorted_rows(warehouse.read(KEYED_TABLE)) == []


@pytest.mark.parametrize("kind", ["warehouse", "catalog"])
def test_failed_replace_preserves_existing_rows(spark, warehouse, kind):
    target = warehouse if kind == "warehouse" else Catalog(spark, "default")
    table = Table("plain", "id bigint")
    for row_count in (3, 100):
        target.replace(table, spark.range(row_count))
    with pytest.raises(Exception, match="stopped by the test"):
        target.replace(table, with_failing_task(spark.range(5)))
    assert_same_rows(target.read(table), spark.range(100))
    target.replace(table, target.read(table).filter("id < 2"))
    assert sorted_rows(target.read(table)) == [(0,), (1,)]


def test_incomplete_table_raises_on_read_and_is_not_listed(spark, warehouse):
    with pytest.raises(Exception, match="stopped by the test"):
        warehouse.replace(
            KEYED_TABLE,
            with_failing_task(make_df(spark, KEYED_TABLE.schema, [(1, "one")])),
        )
    with pytest.raises(IncompleteTableError):
        warehouse.read(KEYED_TABLE)
    warehouse.declare(PARTITIONED_TABLE)
    assert Warehouse(spark, warehouse.root).tables() == [PARTITIONED_TABLE]


def test_upsert_does_not_rewrite_existing_files(spark, warehouse):
    warehouse.replace(
        KEYED_TABLE,
        make_df(spark, KEYED_TABLE.schema, [(key, "old") for key in range(30)]),
    )
    mtimes_before = parquet_file_mtimes(warehouse.root)
    warehouse.upsert(KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [(4, "new")]))
    assert mtimes_before < parquet_file_mtimes(warehouse.root)
    assert_same_rows(
        warehouse.read(KEYED_TABLE),
        [(key, "new" if key == 4 else "old") for key in range(30)],
    )


def test_layer_compaction_and_replay_preserve_latest_rows(spark, warehouse):
    for layer in (0, 1, 1, 2, 2, 10):
        warehouse.upsert(
            KEYED_TABLE,
            make_df(spark, KEYED_TABLE.schema, [(-1, str(layer)), (layer, "new")]),
            layer,
        )
    assert sorted_rows(warehouse.read(KEYED_TABLE)) == [
        (-1, "10"),
        (0, "new"),
        (1, "new"),
        (2, "new"),
        (10, "new"),
    ]
    assert sorted_rows(warehouse.read_before(KEYED_TABLE, 2)) == [
        (-1, "1"),
        (0, "new"),
        (1, "new"),
    ]
    assert len(warehouse.partitions(KEYED_TABLE)) == 1 + warehouse.max_layers


def test_upsert_deletes_rows_matching_condition(spark, warehouse):
    warehouse.upsert(
        KEYED_TABLE,
        make_df(spark, KEYED_TABLE.schema, [(key, "old") for key in range(6)]),
    )
    changes_df = make_df(
        spark, KEYED_TABLE.schema, [(9, "new"), *((key, None) for key in range(6))]
    )
    warehouse.upsert(KEYED_TABLE, changes_df, delete=F.col("text").isNull())
    assert sorted_rows(warehouse.read(KEYED_TABLE)) == [(9, "new")]


def test_merge_on_read_broadcasts_small_changes_and_scans_large_changes_once(
    spark, warehouse
):
    warehouse.replace(
        KEYED_TABLE,
        make_df(spark, KEYED_TABLE.schema, [(key, "old") for key in range(30)]),
    )
    warehouse.upsert(
        KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [(4, "new"), (40, "new")])
    )
    assert "SortMergeJoin" not in executed_plan(warehouse.read(KEYED_TABLE))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        plan = executed_plan(warehouse.read(KEYED_TABLE))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (2, 2)


def test_merge_on_read_resolves_versions_nulls_and_deletes(
    spark, warehouse, either_join
):
    base_rows = [
        (1, "a", 5),
        (2, "a", 5),
        (3, "a", None),
        (4, "a", 5),
        (5, "a", 5),
        (6, "a", 5),
        (7, None, None),
    ]
    first_batch = [
        (1, "b", 4),
        (2, None, 5),
        (3, "b", None),
        (4, "b", None),
        (8, "b", 2),
        (9, None, None),
        (10, "b", 1),
    ]
    second_batch = [
        (5, "gone", 6),
        (6, "gone", 4),
        (8, "c", 1),
        (10, "gone", 1),
        (11, "gone", 1),
    ]
    warehouse.replace(
        VERSIONED_TABLE,
        make_df(
            spark, VERSIONED_TABLE.schema, [*base_rows, (None, "a", 1), (None, "a", 1)]
        ),
    )
    for changes in (first_batch, [], [*second_batch, (None, "c", 2)]):
        warehouse.upsert(
            VERSIONED_TABLE,
            make_df(spark, VERSIONED_TABLE.schema, changes),
            delete=F.col("text").eqNullSafe("gone"),
        )
    unchanged_rows = [
        (1, "a", 5),
        (4, "a", 5),
        (6, "a", 5),
        (7, None, None),
        (None, "a", 1),
        (None, "a", 1),
    ]
    upserted_rows = [
        (2, None, 5),
        (3, "b", None),
        (8, "b", 2),
        (9, None, None),
        (None, "c", 2),
    ]
    assert_same_rows(warehouse.read(VERSIONED_TABLE), unchanged_rows + upserted_rows)


def test_ratings_merge_deduplicates_by_key(spark, warehouse, either_join):
    day = date(2024, 3, 1)
    existing_rows = [
        (1, 5, 2, day),
        (1, 5, 2, day),
        (2, 5, 3, day),
        (2, 5, 4, None),
        (None, 5, 1, day),
        (3, None, 1, day),
    ]
    lines = ["1\t5\t4\t2024-03-01", "2\t5\t5\t", "4\t5\t1\t", ""] * 2
    merges.RATINGS.start(
        make_df(spark, tables.RATINGS.schema, existing_rows), warehouse
    )
    merges.RATINGS.merge(
        make_df(spark, LINES_SCHEMA, [(day, line) for line in lines]), warehouse
    )
    assert sorted_rows(warehouse.read(merges.RATINGS.table)) == [
        (1, 5, 4, day),
        (2, 5, 3, day),
        (4, 5, 1, None),
    ]


def test_replaces_and_reads_individual_partitions(spark, warehouse):
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    warehouse.replace(
        PARTITIONED_TABLE,
        make_df(
            spark,
            PARTITIONED_TABLE.schema,
            [(1, first_day), (2, second_day), (3, None)],
        ),
    )
    changes_df = make_df(spark, PARTITIONED_TABLE.schema, [(4, second_day), (5, None)])
    warehouse.replace_partitions(PARTITIONED_TABLE, changes_df)
    assert_same_rows(
        warehouse.read(PARTITIONED_TABLE), [(1, first_day), (4, second_day), (5, None)]
    )
    assert_same_rows(
        warehouse.read(PARTITIONED_TABLE, distinct_partitions(changes_df, "day")),
        changes_df,
    )


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database embedded in the Spark session's JVM."""
    settings = {
        "url": f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true",
        "connections": "3",
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in settings.items()}
    ):
        return Database.from_settings(spark)


def test_database_replace_creates_then_overwrites_table(spark, odd_shop, database):
    ratings_df = Shop(spark, odd_shop).ratings.union(
        make_df(spark, tables.RATINGS.schema, [(-(2**63), -5, 1, None)])
    )
    assert not database.exists(tables.RATINGS)
    database.replace(tables.RATINGS, ratings_df.limit(5))
    database.replace(tables.RATINGS, ratings_df)
    assert database.exists(tables.RATINGS)
    assert_same_rows(database.read(tables.RATINGS), ratings_df)


def test_failed_database_replace_preserves_existing_table(spark, database):
    constrained_db = Database(
        spark, database.url, {"createTableColumnTypes": "text VARCHAR(3)"}
    )
    database.replace(KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [(1, "old")]))
    with pytest.raises(Exception, match="(?i)truncation"):
        constrained_db.replace(
            KEYED_TABLE,
            make_df(spark, KEYED_TABLE.schema, [(2, "new"), (3, "too long")]),
        )
    assert sorted_rows(database.read(KEYED_TABLE)) == [(1, "old")]


def test_database_replace_restages_rows_duplicated_by_task_retry(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, name, properties):
        monkeypatch.undo()
        for _ in range(2):
            original_jdbc(writer, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace(KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [(1, "one")]))
    assert sorted_rows(database.read(KEYED_TABLE)) == [(1, "one")]


def test_database_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)
