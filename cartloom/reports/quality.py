"""Data quality checks to review before a load. Each input is scanned once for all of its checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import KNOWN_ACTIONS
from cartloom.functions.numbers import sum_if
from cartloom.operators.joins import lookup
from cartloom.operators.rows import explode_tuples
from cartloom.sources import access_log, action_log
from cartloom.sources.ratings import has_valid_rating


def check_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Count ratings that have missing or unknown ids, have an invalid star value, or are duplicates."""
    checks = {"missing_id": _has_null_id(), "bad_rating": _not_true(has_valid_rating())}
    return _build_quality_report(
        "ratings", _count_duplicates(ratings), checks, users, items
    )


def check_action_log(
    raw_actions: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Count raw log rows that have missing or unknown ids, have an invalid action or timestamp, or are duplicates."""
    checks = {
        "missing_id": _has_null_id(),
        "bad_action": _not_true(F.col("action_type").isin(*KNOWN_ACTIONS)),
        "bad_time": F.col("event_time").isNull(),
    }
    return _build_quality_report(
        "action_log",
        action_log.parse_actions(_count_duplicates(raw_actions)),
        checks,
        users,
        items,
    )


def check_access_log(lines: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Count raw log lines that are malformed, reference an unknown id, or are duplicates."""
    parsed = access_log.with_fields(_count_duplicates(lines)).withColumn(
        "is_event", access_log.is_event()
    )
    event_ids = {
        name: F.when(F.col("is_event"), F.col(name)) for name in ("user_id", "item_id")
    }
    return _build_quality_report(
        "access_log",
        parsed.withColumns(event_ids),
        {"malformed": ~F.col("is_event")},
        users,
        items,
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _has_null_id() -> Column:
    return F.col("user_id").isNull() | F.col("item_id").isNull()


def _not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _build_quality_report(
    table_name: str,
    df: DataFrame,
    checks: Mapping[str, Column],
    users: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return one row per entry in ``checks``, plus the common unknown user, unknown item and duplicate checks."""
    checks = dict(checks)
    for entity, dimension in (("user", users), ("item", items)):
        join_key = f"{entity}_id"
        match_col = f"listed_{entity}"
        df = lookup(
            df, dimension.select(join_key, F.lit(True).alias(match_col)), join_key
        )
        checks[f"unknown_{entity}"] = (
            F.col(join_key).isNotNull() & F.col(match_col).isNull()
        )
    failure_counts = {
        check: sum_if(condition, "copies") for check, condition in checks.items()
    }
    failure_counts["repeated_row"] = F.zeroifnull(F.sum(F.col("copies") - 1))
    totals = df.agg(
        F.zeroifnull(F.sum("copies")).alias("total_rows"),
        *(count.alias(check) for check, count in failure_counts.items()),
    )
    per_check = explode_tuples(
        ("check_name", "failed_rows"),
        [(check, F.col(check)) for check in failure_counts],
    )
    return totals.select(per_check, "total_rows").select(
        F.lit(table_name).alias("table_name"), "check_name", "total_rows", "failed_rows"
    )
