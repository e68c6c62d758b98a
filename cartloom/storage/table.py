"""Table definitions and the interface that load targets implement."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, and either a primary ``key`` or partition columns.

    For each key, the row with the highest ``version`` values is current, with ties going to the
    latest write. Partition columns that are not in the schema are written but not read back.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    version: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names


class Target(Protocol):
    """A storage backend for tables: a ``Warehouse``, a ``Catalog`` or a ``Database``."""

    def exists(self, table: Table) -> bool:
        """Return whether the table has been fully written."""

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed. Existing data is preserved on failure."""
