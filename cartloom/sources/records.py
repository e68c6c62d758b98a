"""User and item CSV files. The first field is the ID, and quoted fields may span lines.

Full files are table exports and are read permissively. Incremental deliveries are validated:
a record is *valid* if it is well-formed CSV with the expected number of fields and a numeric ID.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.functions.text import (
    NUMBER_PATTERN,
    empty_to_null,
    full_match,
    number,
    parse_int,
)
from cartloom.functions.times import iso_date
from cartloom.sources import csv_records, files
from cartloom.sources.csv_records import CSV_FIELD

FIRST_ID = 100001

_FIELD_PARSERS = {
    "bigint": number,
    "int": lambda text: parse_int(text, signed=True),
    "date": iso_date,
    "string": empty_to_null,
}


@dataclass(frozen=True)
class RecordFormat:
    """A CSV format, defined by its header and the schema its fields are parsed into."""

    header: tuple[str, ...]
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names, starting with the ID column."""
        return StructType.fromDDL(self.schema).names

    def read_files(self, spark: SparkSession, location: str) -> DataFrame:
        """Read full export files, each of which starts with the header."""
        return csv_records.read_typed(spark, location, self.schema, self.header)

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` as CSV, overwriting ``folder``."""
        files.write_csv(df.select(*self.columns), folder, self.header)

    def is_valid(self) -> Column:
        """Return whether ``raw_record`` is valid. Header lines are invalid."""
        return full_match(
            F.col("raw_record"),
            f'(?:{NUMBER_PATTERN}|"{NUMBER_PATTERN}")(?:,{CSV_FIELD}){{{len(self.header) - 1}}}',
        )

    def typed_records(self, records: DataFrame) -> DataFrame:
        """Replace a valid ``raw_record`` with typed columns. Empty or unparseable fields are null."""
        fields = StructType.fromDDL(self.schema).fields
        string_schema = ", ".join(f"{field.name} string" for field in fields)
        typed_cols = {
            field.name: _FIELD_PARSERS[field.dataType.simpleString()](
                F.col("_fields")[field.name]
            )
            for field in fields
        }
        return (
            records.withColumn(
                "_fields", F.from_csv("raw_record", string_schema, files.CSV_DIALECT)
            )
            .withColumns(typed_cols)
            .drop("_fields", "raw_record")
        )


USERS = RecordFormat(
    header=("ID", "username", "name", "sex", "address", "mail", "birthdate"),
    schema="user_id bigint, username string, full_name string, sex string, address string, mail string, birthdate date",
)
ITEMS = RecordFormat(
    header=("ID", "Name", "Price", "Category"),
    schema="item_id bigint, item_name string, price int, category string",
)
