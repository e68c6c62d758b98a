"""Strict parsers for string columns. Malformed input returns null instead of raising an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limited to the most digits that always fit in a bigint and an int, respectively.
NUMBER_PATTERN = "[0-9]{1,18}"
SMALL_NUMBER_PATTERN = "[0-9]{1,9}"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return F.when(full_match(text, NUMBER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column, signed: bool = False) -> Column:
    """Parse 1 to 9 ASCII digits as an int; ``signed`` allows a leading minus sign."""
    pattern = f"-?{SMALL_NUMBER_PATTERN}" if signed else SMALL_NUMBER_PATTERN
    return F.when(full_match(text, pattern), text.try_cast("int"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
