"""Managed tables in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.storage.table import Table


class Catalog:
    """Reads and overwrites tables in an existing database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the catalog. Tables are registered only after a complete write."""
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self._name(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df`` via a staging table, so a failed write leaves the existing table intact."""
        table_name = self._name(table)
        df.select(*table.columns).write.saveAsTable(
            f"{table_name}_staged", mode="overwrite"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.spark.sql(f"ALTER TABLE {table_name}_staged RENAME TO {table_name}")

    def _name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"
