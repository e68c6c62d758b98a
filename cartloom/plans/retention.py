"""Expiring old days of the growing log table into a summary that still gives the weighted ratings in full.

An expiry writes its totals, then records which days of which files they cover, and then empties those
days. Totals count only once that record exists, and recorded events are never totalled again. An
expiry can therefore be stopped and repeated anywhere, and a file may be delivered again after it.
"""

import dataclasses
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.plans.appends import DAILY_LOG
from cartloom.storage.table import Table
from cartloom.storage.warehouse import NULL_PARTITION, Warehouse

_KEY = ("user_id", "item_id", "action_type")

EXPIRED_TOTALS = Table(
    "expiredLogTotals",
    "user_id bigint, item_id bigint, action_type string, event_count bigint, preference_sum bigint, expiry_no int",
    partition_by=("expiry_no",),
)
EXPIRED_PARTS = Table(
    "expiredLogParts",
    "event_date date, file_date date, file_id string, expiry_no int",
    partition_by=("expiry_no",),
)
_LOG_WITH_FILES = dataclasses.replace(
    DAILY_LOG, schema=f"{DAILY_LOG.schema}, file_id string"
)


def expire_events(warehouse: Warehouse, cutoff: date) -> None:
    """Move events dated before ``cutoff`` into the summary, using the file date for those without a timestamp.

    Retained date partitions are neither read nor rewritten.
    """
    days = [
        day
        for day in warehouse.partitions(DAILY_LOG)
        if day == NULL_PARTITION or day < cutoff.isoformat()
    ]
    expiring = warehouse.read(_LOG_WITH_FILES, days).filter(
        F.coalesce("event_date", "file_date") < cutoff
    )
    expiry_no = 1 + max(map(int, warehouse.partitions(EXPIRED_PARTS)), default=0)
    unprocessed = _filter_unexpired(expiring, warehouse).withColumn(
        "expiry_no", F.lit(expiry_no)
    )
    warehouse.replace_partitions(
        EXPIRED_TOTALS, _aggregate_totals(unprocessed, "expiry_no")
    )
    warehouse.replace_partitions(
        EXPIRED_PARTS, unprocessed.select(*EXPIRED_PARTS.columns).distinct()
    )

    event_date, file_date = (
        F.col(name).cast("string") for name in ("event_date", "file_date")
    )
    partition = F.when(
        event_date.isNull(), F.array(F.lit(NULL_PARTITION), file_date)
    ).otherwise(F.array(event_date))
    warehouse.empty_partitions(
        DAILY_LOG,
        [values for (values,) in expiring.select(partition).distinct().collect()],
    )


def expired_and_retained_totals(warehouse: Warehouse) -> DataFrame:
    """Return event counts and preference sums per user, item and action, for both expired and retained events."""
    expired = warehouse.read(EXPIRED_TOTALS, warehouse.partitions(EXPIRED_PARTS)).drop(
        "expiry_no"
    )
    retained = _aggregate_totals(
        _filter_unexpired(warehouse.read(_LOG_WITH_FILES), warehouse)
    )
    totals = expired.toDF(*_KEY, "expired_count", "expired_preference").unionByName(
        retained.toDF(*_KEY, "kept_count", "kept_preference"), allowMissingColumns=True
    )
    return totals.groupBy(*_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in totals.drop(*_KEY).columns)
    )


def _filter_unexpired(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    return lookup(
        events, warehouse.read(EXPIRED_PARTS), DAILY_LOG.partition_by, "left_anti"
    )


def _aggregate_totals(events: DataFrame, *extra_keys: str) -> DataFrame:
    aggregates = F.count("*").alias("event_count"), F.sum("preference").alias(
        "preference_sum"
    )
    return events.groupBy(*_KEY, *extra_keys).agg(*aggregates)
