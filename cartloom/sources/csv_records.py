"""Parallel reader for multiline CSV that tolerates malformed quoting.

Spark's built-in reader uses one task per file in multiline mode, and an unclosed quote consumes the rest
of the file. This module reads file splits line by line instead. A line that *opens* a quoted field and
leaves it unclosed starts a multiline record only if subsequent lines *close* that record correctly.
Otherwise it is treated as a single malformed record, and parsing resumes on the next line.

Only files containing such a line are shuffled. Windows run within each split, then over one row per split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cartloom.functions.text import full_match
from cartloom.operators.joins import lookup
from cartloom.sources import files
from cartloom.storage.scratch import materialize

_QUOTED_TEXT = '(?:[^"]++|"")*+'
CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"\r\n]*+)'
# Patterns for a line that ends inside quotes, starts and ends inside quotes, or starts inside them and ends the record.
_OPENS_QUOTE = f'(?:{CSV_FIELD},)*+"{_QUOTED_TEXT}'
_CONTINUES_QUOTE = f'{_QUOTED_TEXT}(?:",{_OPENS_QUOTE})?'
_CLOSES_QUOTE = rf'{_QUOTED_TEXT}"(?:,{CSV_FIELD})*+\r?'

# Number of low bits in a line's position that hold the row index within the task. The high bits hold the split index.
_ROW_BITS = 33


def read_records(
    spark: SparkSession, location: str, header: Sequence[str] = ()
) -> DataFrame:
    """Read each unparsed ``raw_record`` with its ``file_name`` and a ``record_id`` that increases within the file.

    Blank lines and header lines are kept as records, except that a file's first line is skipped if it is ``header``.
    """
    text_df = spark.read.text(location, lineSep="\n")
    metadata = F.col("_metadata")
    split_index = F.expr(
        "_metadata.file_block_start div greatest(_metadata.file_block_length, 1)"
    )
    position = F.shiftleft(F.least(split_index, F.lit(1 << 62 - _ROW_BITS)), _ROW_BITS)
    position += F.monotonically_increasing_id() % (1 << _ROW_BITS)
    lines = text_df.select(
        "*",
        metadata.file_name.alias("file_name"),
        metadata.file_path.alias("path"),
        position.alias("at"),
    )

    is_header = F.col("value").isin(
        [",".join(header) + suffix for suffix in ("", "\r") if header]
    )
    header_pos = F.when(
        F.min(F.when(is_header, F.col("at"))) == F.min("at"), F.min("at")
    )
    agg_exprs = (
        header_pos.alias("header_at"),
        F.count_if(is_header).alias("headers"),
        F.max(_matches_quoted_line(_OPENS_QUOTE)).alias("spans"),
    )
    file_stats = materialize(lines.groupBy("path").agg(*agg_exprs))
    # Positions change if the cluster is resized between scans, so use them only to disambiguate repeated headers.
    is_first = F.expr("header_at IS NOT NULL AND (headers = 1 OR at = header_at)")
    data_lines = lookup(lines, file_stats, "path").filter(~(is_header & is_first))
    multiline_flags = {
        row["spans"] for row in file_stats.select("spans").distinct().collect()
    }
    records = data_lines.filter(
        "NOT spans" if False in multiline_flags else "false"
    ).select(*lines.columns)
    if True in multiline_flags:
        records = records.unionByName(
            _join_lines(data_lines.filter("spans").select(*lines.columns))
        )
    result_df = records.withColumns(
        {
            "raw_record": files.strip_carriage_return(F.col("value")),
            "record_id": F.col("at"),
        }
    )
    return result_df.drop("value", "path", "at")


def read_typed(
    spark: SparkSession, location: str, schema: str, header: Sequence[str]
) -> DataFrame:
    """Read the records after ``header``, applying ``schema`` by position. Fields that fail to parse are null."""
    records = read_records(spark, location, header).filter("raw_record != ''")
    fields = F.inline(F.array(F.from_csv("raw_record", schema, files.CSV_DIALECT)))
    return records.select(
        fields, *records.drop("raw_record", "record_id", "file_name").columns
    )


def _matches_quoted_line(pattern: str) -> Column:
    return F.col("value").contains('"') & full_match(F.col("value"), pattern)


def _join_lines(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records, assigning each the position ``at`` of its last line.

    A ``stop`` is a line that an open quoted field cannot continue past. It ``sets`` the quote state to open
    if it opens a field and to closed otherwise. If it could either open or close one, it ``flips`` the state.
    """
    opens_quote = _matches_quoted_line(_OPENS_QUOTE)
    closes_quote = _matches_quoted_line(_CLOSES_QUOTE)
    is_stop = F.col("value").contains('"') & ~_matches_quoted_line(_CONTINUES_QUOTE)
    state_cols = {
        "split": F.shiftright("at", _ROW_BITS),
        "stop": F.when(is_stop, F.struct("at", closes_quote.alias("closes"))),
        "flips": (opens_quote & closes_quote).cast("bigint"),
        "sets": F.when(
            is_stop & ~(opens_quote & closes_quote), opens_quote.cast("bigint")
        ),
    }
    line_states = materialize(
        _scan(lines.withColumns(state_cols), Window.partitionBy("path", "split"), "at")
    )
    split_states = line_states.groupBy("path", "split").agg(
        F.min("stop").alias("stop"),
        F.sum("flips").alias("flips"),
        F.max_by(F.col("last_set") + F.col("flipped"), "at").alias("sets"),
    )
    file_window = Window.partitionBy("path")
    initial_state = F.lag(F.zeroifnull("last_set") + F.col("flipped"), default=0).over(
        file_window.orderBy("split")
    )
    boundary_states = _scan(split_states, file_window, "split").select(
        "path",
        "split",
        initial_state.alias("set_before"),
        F.col("next_stop").alias("stop_after"),
    )
    in_quotes = (
        F.pmod(F.coalesce("last_set", "set_before") + F.col("flipped"), F.lit(2)) == 1
    )
    next_stop = F.coalesce("next_stop", "stop_after")
    end_pos = F.when(in_quotes & next_stop["closes"], next_stop["at"]).otherwise(
        F.col("at")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("at", "value")))["value"], "\n"
    )
    group_cols = lines.drop("at", "value").columns
    return (
        lookup(line_states, boundary_states, ["path", "split"])
        .groupBy(*group_cols, end_pos.alias("at"))
        .agg(record_text.alias("value"))
    )


def _scan(df: DataFrame, window: WindowSpec, order_col: str) -> DataFrame:
    """Add ``next_stop`` and the running quote state. A field is open after a row if ``last_set + flipped`` is odd."""
    cumulative_window = window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    lookahead_window = window.orderBy(F.desc(order_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        df.withColumn("flipped", F.sum("flips").over(cumulative_window))
        .withColumn(
            "last_set",
            F.last(F.col("sets") - F.col("flipped"), ignorenulls=True).over(
                cumulative_window
            ),
        )
        .withColumn(
            "next_stop", F.last("stop", ignorenulls=True).over(lookahead_window)
        )
    )
