"""JDBC-backed table storage."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from cartloom.storage.scratch import materialize, temporary_results
from cartloom.storage.table import Table

SETTINGS_PREFIX = "spark.cartloom.jdbc."
DEFAULT_CONNECTIONS = 8
STAGING_ATTEMPTS = 3


class Database:
    """Reads and writes JDBC tables using at most ``connections`` concurrent connections.

    ``options`` (``user``, ``password``, etc.) are passed through to Spark's JDBC data source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self._options = {"batchsize": "10000", "fetchsize": "10000", **(options or {})}
        self._one_table_at_a_time = threading.Lock()

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create a ``Database`` from the session's ``spark.cartloom.jdbc.*`` settings."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to the database's JDBC address."
            )
        url = options.pop("url")
        connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
        return cls(spark, url, options, connections)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, regardless of how the database case-folds unquoted identifiers."""
        with self._transaction() as connection:
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            metadata = connection.getMetaData()
            name_variants = {table.name, table.name.lower(), table.name.upper()}
            return any(
                metadata.getTables(catalog, schema, name, None).next()
                for name in name_variants
            )

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, using partition predicates derived from all of its bigint columns."""
        fields = StructType.fromDDL(table.schema).fields
        quote = self._dialect().quoteIdentifier
        mod_exprs = [
            f"MOD(COALESCE({quote(field.name)}, 0), {self.connections})"
            for field in fields
            if field.dataType == LongType()
        ]
        partition_expr = f"ABS(MOD({' + '.join(mod_exprs)}, {self.connections}))"
        predicates = (
            [f"{partition_expr} = {index}" for index in range(self.connections)]
            if mod_exprs
            else None
        )
        return self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self._options
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist.

        Rows are written to a staging table that is swapped in within a single transaction, so
        readers never see a partial load. If an executor is lost just after a task commits, the task
        is retried and inserts duplicates. The staged row count is therefore validated, and staging
        is retried on a mismatch.
        """
        options = {**self._options, "numPartitions": str(self.connections)}
        with temporary_results(self.spark):
            df = materialize(df.select(*table.columns))
            for _ in range(STAGING_ATTEMPTS):
                with self._one_table_at_a_time, self._staging_table(table) as staging:
                    df.write.jdbc(self.url, staging.name, properties=options)
                    if self._row_count(staging) == df.count():
                        self._swap_in(staging, table)
                        return
        raise RuntimeError(
            f"The rows of {table.name} could not be staged exactly once; its old rows were kept."
        )

    @contextmanager
    def _staging_table(self, table: Table) -> Iterator[Table]:
        """Yield a uniquely named staging table definition, and drop the table on exit if it exists."""
        staging = Table(f"{table.name}_{uuid.uuid4().hex[:8]}", table.schema)
        try:
            yield staging
        finally:
            if self.exists(staging):
                self._execute(f"DROP TABLE {staging.name}")

    def _row_count(self, table: Table) -> int:
        count_query = f"(SELECT COUNT(*) AS row_count FROM {table.name}) counted"
        return self.spark.read.jdbc(
            self.url, count_query, properties=self._options
        ).first()[0]

    def _swap_in(self, staging: Table, table: Table) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {table.name}"] if self.exists(table) else []
        self._execute(*drop_statements, rename_sql.format(staging.name, table.name))

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a transactional connection, created through Spark's factory so it finds the same JDBC drivers."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self._options, "url": self.url, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
