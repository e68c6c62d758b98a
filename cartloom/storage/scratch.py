"""Scratch storage for intermediate results in the shared ``spark.checkpoint.dir`` directory.

Results stored here survive executor loss. This module only deletes directories that it
created: those of a ``temporary_results`` block when the block exits, and all others when
the application exits.
"""

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartloom.storage import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return checkpoint_dir or Path(tempfile.gettempdir()).resolve().as_uri()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return paths.join(
        _block_folder.get() or _application_folder(spark), _unique(prefix)
    )


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    Unlike ``DataFrame.checkpoint``, this allows downstream column pruning and gives Spark accurate
    size statistics for broadcast decisions. A DataFrame previously returned by this function is
    returned unchanged. If ``reader`` is given, the data is read back in that session.
    """
    if df in _materialized:
        return df
    spark = reader or df.sparkSession
    location = new_folder(spark, "rows")
    df.write.parquet(location)
    materialized_df = spark.read.schema(df.schema).parquet(location)
    _materialized.add(materialized_df)
    return materialized_df


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized inside the block on exit. They must not be used afterwards."""
    temp_dir = new_folder(spark, "block")
    token = _block_folder.set(temp_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        file_system, path = paths.resolve(spark, temp_dir)
        file_system.delete(path, True)


def _application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        app_dir = paths.join(shared_dir, _unique("cartloom"))
        file_system, path = paths.resolve(spark, app_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[key] = app_dir
    return _application_folders[key]


def _unique(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
