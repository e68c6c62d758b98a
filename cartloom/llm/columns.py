"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns in a ``select``. Downstream filters on them do not re-evaluate the struct."""
    return F.inline(F.array(struct))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names, name = {column.lower() for column in df.columns}, f"_{base_name}"
    while any(name in column for column in existing_names):
        name = f"_{name}"
    return name


def document_key() -> dict[str, Column]:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "text_key": F.xxhash64("text")}


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, splitting hot keys.

    ``join_keys`` maps the key columns of ``lookup_df`` to expressions over ``df``.
    """
    aliases = {key: unique_column_name(df, key) for key in join_keys}
    keyed_df = df.withColumns({aliases[key]: expr for key, expr in join_keys.items()})
    return lookup(
        keyed_df, lookup_df.withColumnsRenamed(aliases), list(aliases.values()), how
    ).drop(*aliases.values())
