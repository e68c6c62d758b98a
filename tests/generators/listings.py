"""Synthetic users and items. Each row depends only on the seed and its id."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cartloom.sources.records import FIRST_ID

# Vocabulary for fictional names and places.
SYLLABLES = (
    "al",
    "bre",
    "cor",
    "dun",
    "el",
    "fay",
    "gil",
    "hal",
    "io",
    "jor",
    "kel",
    "lin",
    "mor",
    "ned",
    "os",
    "pim",
)
STREET_KINDS = ("Street", "Lane", "Road", "Square")
MAIL_DOMAINS = ("mail.example", "post.example", "inbox.example")
STYLES = ("Classic", "Compact", "Folding", "Rustic", "Slim", "Sturdy")
MATERIALS = ("Bamboo", "Brass", "Canvas", "Glass", "Oak", "Wool")
GOODS = ("Basket", "Bench", "Bowl", "Case", "Lamp", "Shelf", "Stool", "Tray")
CATEGORIES = (
    "Bath",
    "Bedroom",
    "Camping",
    "Garden",
    "Kids",
    "Kitchen",
    "Office",
    "Pets",
    "Sports",
    "Travel",
)

SEXES = ("M", "F")
BIRTHDATES = (date(1940, 1, 1), date(2009, 12, 31))
LIST_PRICES = (50_000, 100_000_000)


def new_ids(spark: SparkSession, count: int, column_name: str) -> DataFrame:
    """Return ``count`` consecutive ids, starting at ``FIRST_ID``, in a column named ``column_name``."""
    return spark.range(FIRST_ID, FIRST_ID + count).toDF(column_name)
