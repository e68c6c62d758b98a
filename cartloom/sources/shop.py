"""The shop's input tables, stored as Parquet in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.sources import access_log, action_log, ratings, records
from cartloom.storage import paths

LINES_SCHEMA = "file_date date, raw_line string"
RECORDS_SCHEMA = "record_id bigint, file_date date, raw_record string"

SCHEMAS = {
    "access_log": LINES_SCHEMA,
    "mirror_log": LINES_SCHEMA,
    "action_log": f"{action_log.SCHEMA}, file_date date",
    "ratings": ratings.SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "shop_users": records.USERS.schema,
    "shop_items": records.ITEMS.schema,
    "user_records": RECORDS_SCHEMA,
    "item_records": RECORDS_SCHEMA,
}


class Shop:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``SCHEMAS`` without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            paths.join(self.folder, f"{name}.parquet")
        )

    @property
    def events(self) -> DataFrame:
        """The events parsed from the raw access log."""
        return access_log.parse_events(self.table("access_log"))

    def events_of(self, *actions: str) -> DataFrame:
        """Return parsed events of the given action types; cheaper than filtering ``events``."""
        return access_log.parse_actions(self.table("access_log"), *actions)

    @property
    def actions(self) -> DataFrame:
        """The CSV event log, with parsed timestamps."""
        return action_log.parse_actions(self.table("action_log"))

    @property
    def ratings(self) -> DataFrame:
        """The star ratings."""
        return self.table("ratings")

    @property
    def users(self) -> DataFrame:
        """The user accounts, one row per ``user_id``."""
        return self.table("shop_users")

    @property
    def items(self) -> DataFrame:
        """The item catalog, one row per ``item_id``."""
        return self.table("shop_items")
