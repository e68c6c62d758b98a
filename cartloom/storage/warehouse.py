"""Parquet tables stored under a common root directory.

Each table alternates between two *generation directories*. An overwrite writes data to the inactive
one, then commits a manifest there with the table definition and generation number. Readers use the
highest committed generation, so they see either the old or the new snapshot, never a partial write.

Keyed tables are merge-on-read: a base plus up to ``max_layers`` delta layers. An upsert writes only
a single delta layer, and the layers are periodically compacted into a new base.
"""

import dataclasses
import json
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.joins import fits_broadcast
from cartloom.operators.ranking import get_latest_records
from cartloom.operators.rows import create_empty_df
from cartloom.storage import paths
from cartloom.storage.scratch import materialize, new_folder, temporary_results
from cartloom.storage.table import Table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_GENERATION_FOLDERS = ("even", "odd")
_MANIFEST = "_table.json"
_LAYER, _IS_DELETED = "layer_no", "is_deleted"
_BASE_LAYER = -1


class IncompleteTableError(RuntimeError):
    """Raised when a table's initial write started but did not complete."""


class _Manifest(NamedTuple):
    """Table metadata. ``generation`` counts full overwrites; 0 means only incremental writes so far."""

    generation: int
    table: Table


class Warehouse:
    """Reads, overwrites and updates tables under ``root``. Each table supports only one writer at a time.

    Partitions are identified by the string value of the first partition column, such as ``"2024-03-08"``.
    """

    def __init__(self, spark: SparkSession, root: str, max_layers: int = 32):
        self.spark = spark
        self.root = str(root)
        self.max_layers = max_layers

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at ``root``, or an empty one in scratch storage if no root is given."""
        return cls(spark, root or new_folder(spark, "warehouse"))

    def tables(self) -> list[Table]:
        """Return the definitions of all readable tables, loaded from their manifests."""
        manifests = map(self._manifest, sorted(paths.list_names(self.spark, self.root)))
        return [manifest.table for manifest in manifests if manifest]

    def exists(self, table: Table) -> bool:
        """Return whether ``replace`` has completed at least once for the table."""
        manifest = self._manifest(table.name)
        return bool(manifest and manifest.generation)

    def declare(self, table: Table) -> str:
        """Create an empty table if it does not exist, and return its data directory."""
        manifest = self._manifest(table.name) or self._publish(table, generation=0)
        return self._side(table.name, manifest.generation)

    def partitions(self, table: Table) -> list[str]:
        """Return the table's sorted partition values."""
        return sorted(self._folders(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, which is empty if never written. ``partitions`` prunes the file listing."""
        return (
            self.read_before(table, None)
            if table.key
            else self._scan(table, partitions)
        )

    def read_before(self, table: Table, layer: int | None) -> DataFrame:
        """Read a keyed table as it was before ``layer`` was written. That layer must not have been compacted.

        If the changed keys can be broadcast, the base is not shuffled: only rows with a changed key are
        merged, and the rest pass through. Otherwise, the base is scanned and shuffled once.
        """
        layers = [
            str(layer_id)
            for layer_id in self._layers(table)
            if layer is None or layer_id < layer
        ]
        df = self._scan(_physical_table(table), [str(_BASE_LAYER)])
        keys = list(table.key)
        if layers:
            delta_df = self._scan(_physical_table(table), layers)
            order_by = [*table.version, _LAYER]
            is_active = ~F.col(_IS_DELETED)
            if fits_broadcast(delta_df.select(*keys)):
                latest_df = get_latest_records(
                    df.join(delta_df, keys, "left_semi").unionByName(delta_df),
                    keys,
                    order_by,
                )
                df = df.join(delta_df, keys, "left_anti").unionByName(
                    latest_df.filter(is_active)
                )
            else:
                df = _merge_by_version(
                    df, get_latest_records(delta_df, keys, order_by), keys, order_by
                ).filter(is_active)
        return df.select(*table.columns)

    def read_layer(self, table: Table, layer: int) -> DataFrame:
        """Read the delta layer written by a single ``upsert``."""
        return self._scan(_physical_table(table), [str(layer)]).select(*table.columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may itself read from this table.

        The previous generation is retained until the next overwrite so that in-flight queries can finish.
        If the table has a key, it must be unique in ``df``.
        """
        manifest = self._manifest(table.name)
        generation = manifest.generation + 1 if manifest else 1
        self._write(table, df, self._side(table.name, generation), "static")
        self._publish(table, generation)

    def forget_former_rows(self, table: Table) -> None:
        """Purge the inactive generation so that no copies of overwritten rows remain."""
        if manifest := self._manifest(table.name):
            self._blank(self._side(table.name, manifest.generation + 1))

    def replace_partitions(
        self, table: Table, df: DataFrame, covering: Collection[str] = ()
    ) -> None:
        """Dynamically overwrite the leaf partitions present in ``df``, leaving the others unchanged.

        Spark commits the new files only after every task has succeeded, so ``df`` may read from
        this table. Partitions listed in ``covering`` are truncated if ``df`` has no rows for them.
        """
        if not covering:
            self._write(table, df, self.declare(table), "dynamic")
            return
        with temporary_results(self.spark):
            df = materialize(df)
            self._write(table, df, self.declare(table), "dynamic")
            stale_partitions = set(covering) - set(
                distinct_partitions(df, table.partition_by[0])
            )
            self.empty_partitions(table, [[value] for value in stale_partitions])

    def empty_partitions(
        self, table: Table, partitions: Iterable[Sequence[str]]
    ) -> None:
        """Truncate partitions, each identified by the values of one or more leading partition columns."""
        data_dir = self.declare(table)
        for values in partitions:
            self._blank(
                paths.join(data_dir, *map("{}={}".format, table.partition_by, values))
            )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        layer: int | None = None,
        delete: Column | None = None,
    ) -> int:
        """Upsert ``df`` into a keyed table as a new delta layer, and return the layer number.

        For idempotent retries, pass increasing ``layer`` numbers explicitly; rewriting the latest layer
        overwrites it. Rows matching ``delete`` are written as tombstones. Keys must be unique in
        ``df`` and must not contain nulls.
        """
        layers = self._layers(table)
        if layer is None:
            layer = max(layers, default=_BASE_LAYER) + 1
        if len(layers) >= self.max_layers and layer not in layers:
            self.replace(table, self.read(table))
        self._write(table, df, self.declare(table), "dynamic", layer, delete)
        return layer

    def _write(
        self,
        table: Table,
        df: DataFrame,
        data_dir: str,
        overwrite_mode: str,
        layer: int = _BASE_LAYER,
        delete: Column | None = None,
    ) -> None:
        if table.key:
            df = df.withColumns(
                {
                    _LAYER: F.lit(layer),
                    _IS_DELETED: F.lit(False) if delete is None else delete,
                }
            )
        physical_table = _physical_table(table)
        df = df.select(
            *dict.fromkeys([*physical_table.columns, *physical_table.partition_by])
        )
        if table.partition_by:
            # Rebalancing coalesces small partitions into one file each and splits oversized ones.
            df = df.hint("rebalance", *table.partition_by)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *physical_table.partition_by
        )
        writer.parquet(data_dir, mode="overwrite")

    def _blank(self, directory: str) -> None:
        """Overwrite a directory with an empty DataFrame. The write is partitioned, so it creates no data files."""
        writer = create_empty_df(self.spark, "value int, part int").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("part").parquet(directory, mode="overwrite")

    def _scan(self, table: Table, partitions: Collection[str] | None) -> DataFrame:
        manifest = self._manifest(table.name)
        if not manifest:
            if paths.exists(self.spark, paths.join(self.root, table.name)):
                raise IncompleteTableError(
                    f"{table.name} was never written to the end."
                )
            return create_empty_df(self.spark, table.schema)
        data_dir = self._side(table.name, manifest.generation)
        dirs = [data_dir]
        if partitions is not None:
            dirs = [
                directory
                for value, directory in self._folders(table).items()
                if value in partitions
            ]
        if not dirs:
            return create_empty_df(self.spark, table.schema)
        return (
            self.spark.read.schema(table.schema)
            .option("basePath", data_dir)
            .parquet(*dirs)
            .select(*table.columns)
        )

    def _layers(self, table: Table) -> list[int]:
        return [
            layer for layer in map(int, self._folders(table)) if layer != _BASE_LAYER
        ]

    def _folders(self, table: Table) -> dict[str, str]:
        if not (manifest := self._manifest(table.name)):
            return {}
        data_dir = self._side(table.name, manifest.generation)
        names = paths.list_names(self.spark, data_dir)
        return {
            name.partition("=")[2]: paths.join(data_dir, name)
            for name in names
            if "=" in name
        }

    def _side(self, name: str, generation: int) -> str:
        return paths.join(self.root, name, _GENERATION_FOLDERS[generation % 2])

    def _manifest(self, name: str) -> _Manifest | None:
        texts = (
            paths.read_text(self.spark, paths.join(self.root, name, subdir, _MANIFEST))
            for subdir in _GENERATION_FOLDERS
        )
        manifests = [json.loads(text) for text in texts if text]
        if not manifests:
            return None
        latest = max(manifests, key=lambda manifest: manifest["generation"])
        fields = {
            field: tuple(value) if isinstance(value, list) else value
            for field, value in latest.items()
        }
        return _Manifest(fields.pop("generation"), Table(**fields))

    def _publish(self, table: Table, generation: int) -> _Manifest:
        text = json.dumps({"generation": generation, **dataclasses.asdict(table)})
        paths.write_text(
            self.spark, paths.join(self._side(table.name, generation), _MANIFEST), text
        )
        return _Manifest(generation, table)


def distinct_partitions(df: DataFrame, partition_col: Column | str) -> list[str]:
    """Return the sorted distinct partition values. There is one per directory, so they are safe to collect."""
    values_df = (
        df.select(partition_col)
        .toDF("value")
        .distinct()
        .select(F.col("value").cast("string"))
    )
    return sorted(row.value or NULL_PARTITION for row in values_df.collect())


def expand_date_partitions(
    dates: Collection[str], before: int, after: int
) -> list[str]:
    """Return the given date partitions plus those up to ``before`` days earlier and ``after`` days later."""
    return sorted(
        {
            str(np.datetime64(date) + offset)
            for date in dates
            for offset in range(-before, after + 1)
        }
    )


def _merge_by_version(
    base_df: DataFrame, delta_df: DataFrame, keys: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys`` and keep the higher version. A missing side is all nulls, which sort lowest."""
    old_version, new_version = (
        F.struct(*(f"{side}.{name}" for name in order_by)) for side in ("old", "new")
    )
    merged_cols = [
        F.when(new_version > old_version, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in base_df.drop(*keys).columns
    ]
    return (
        base_df.alias("old")
        .join(delta_df.alias("new"), keys, "full")
        .select(*keys, *merged_cols)
    )


def _physical_table(table: Table) -> Table:
    """Return the on-disk table definition. Keyed tables add a tombstone flag and are partitioned by layer."""
    if not table.key:
        return table
    return Table(
        table.name,
        f"{table.schema}, {_IS_DELETED} boolean, {_LAYER} bigint",
        partition_by=(_LAYER,),
    )
