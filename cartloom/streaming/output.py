"""Sinks, triggers and checkpoint locations for streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartloom.session import unless_set
from cartloom.storage import paths
from cartloom.storage.scratch import is_local, materialize, temporary_results
from cartloom.storage.table import Table
from cartloom.storage.warehouse import Warehouse

_POLL_SECONDS = 5
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamOutput:
    """Starts streaming queries that write to a warehouse and store their checkpoints under its root.

    Without a trigger ``interval``, such as ``"1 minute"``, a query processes all available files
    and then stops. On restart, it resumes from its checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Append the stream to a table with exactly-once semantics. The table must have no other writer."""
        writer = (
            df.select(*table.columns)
            .writeStream.format("parquet")
            .partitionBy(*table.partition_by)
        )
        return self._start(table, writer.option("path", self.warehouse.declare(table)))

    def maintain(
        self,
        table: Table,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        large_state: bool = False,
        reads_once: bool = False,
    ) -> StreamingQuery:
        """Update a table by calling ``batch_fn`` with each micro-batch's new or changed rows and its batch ID.

        Batches are materialized so they can be read repeatedly, and empty ones are skipped. The last
        batch is replayed after a failure, so ``batch_fn`` must be idempotent. With ``large_state``,
        state is stored off-heap in RocksDB unless the session configures another provider.

        With ``reads_once``, ``batch_fn`` receives every batch without materialization, including empty ones.
        """
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_results(spark):
                materialized_df = materialize(batch_df, reader=spark)
                if not materialized_df.isEmpty():
                    batch_fn(materialized_df, batch_id)

        self.warehouse.declare(table)
        settings = {_STATE_STORE_SETTING: _ROCKSDB} if large_state else {}
        if is_local(spark):
            # Each state partition commits files on every batch, so more than one per core is wasteful in local mode.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with unless_set(spark, settings):
            writer = df.writeStream.outputMode("update").foreachBatch(
                batch_fn if reads_once else process_batch
            )
            return self._start(table, writer)

    def _start(self, table: Table, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = paths.join(self.warehouse.root, "_checkpoints", table.name)
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def wait_for(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
