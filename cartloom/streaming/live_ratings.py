"""Streaming rating aggregates over log lines and rating files. Late data is never dropped."""

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cartloom.operators.rows import filter_parsed_not_null
from cartloom.plans import feeds
from cartloom.recommend.similarity import compute_weighted_ratings
from cartloom.sources import access_log, ratings
from cartloom.storage.table import Table
from cartloom.streaming.output import StreamOutput

WEIGHTED_RATINGS = Table(
    "weightedRatings",
    "user_id bigint, item_id bigint, weighted_rating double, event_count bigint, last_event_time timestamp",
    key=("user_id", "item_id"),
)
ITEM_AVERAGES = Table(
    "itemAverages",
    "item_id bigint, rater_count bigint, rating_sum bigint, mean_rating double",
    key=("item_id",),
)
INVALID_LINES = Table("liveRejectedRatingLines", feeds.RATINGS.quarantine.schema)

STATE_BUCKETS = 4096

_NULL_DAY_SENTINEL = -(2**31)
_MATRIX_COLUMNS = ("user_id", "item_id", "day", "rating")
_RATINGS_PACKED_AT_ONCE = 500_000


def keep_weighted_ratings(
    lines: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Maintain action-weighted ratings per user and item from raw log lines.

    Running totals are held in Spark's state store, with one small state row per output row. Each
    micro-batch upserts only the totals that changed.
    """
    events_df = filter_parsed_not_null(access_log.parse_events(lines), "item_id")
    totals_df = compute_weighted_ratings(
        events_df, F.max("event_time").alias("last_event_time")
    )
    upsert_batch = functools.partial(output.warehouse.upsert, WEIGHTED_RATINGS)
    return [
        output.maintain(
            WEIGHTED_RATINGS, totals_df, upsert_batch, large_state=True, reads_once=True
        )
    ]


def keep_item_averages(
    lines: DataFrame, output: StreamOutput, buckets: int = STATE_BUCKETS
) -> list[StreamingQuery]:
    """Maintain each item's mean rating from rating file lines, using the latest rating per user.

    The latest ratings are held in Spark's state store, hashed by user and item into ``buckets``. Each
    micro-batch rewrites the affected buckets and applies only its deltas to the stored item totals.
    Use more buckets for small batches over a long history. The count must not change once the stream has run.
    """
    warehouse = output.warehouse

    def update_averages(batch_df: DataFrame, batch_id: int) -> None:
        changed_items_df = batch_df.select("item_id").distinct()
        existing_df = warehouse.read_before(ITEM_AVERAGES, batch_id).join(
            changed_items_df, "item_id", "left_semi"
        )
        averages_df = (
            batch_df.unionByName(existing_df.drop("mean_rating"))
            .groupBy("item_id")
            .agg(
                F.sum("rater_count").alias("rater_count"),
                F.sum("rating_sum").alias("rating_sum"),
            )
            .withColumn("mean_rating", F.col("rating_sum") / F.col("rater_count"))
        )
        warehouse.upsert(ITEM_AVERAGES, averages_df, batch_id)

    deltas_df = _compute_rating_deltas(ratings.parse_valid_ratings(lines), buckets)
    return [
        output.maintain(ITEM_AVERAGES, deltas_df, update_averages, large_state=True),
        output.append(INVALID_LINES, feeds.RATINGS.rejected(lines)),
    ]


def _compute_rating_deltas(ratings_df: DataFrame, buckets: int) -> DataFrame:
    """Compute the change to an item's ``rater_count`` and ``rating_sum`` for each new or updated rating.

    The latest rating per user and item is kept. Null dates sort first, and same-day ties go to the higher rating.
    Each bucket's state is a matrix of its current ratings, so comparison with incoming ratings is vectorized.
    """

    def deserialize(blobs):
        return np.frombuffer(b"".join(blobs), "<i8").reshape(-1, len(_MATRIX_COLUMNS))

    def update_state(_, pdf_iter, state):
        current = deserialize(state.getOption or ())
        for pdf in pdf_iter:
            rows = np.concatenate([current, deserialize(pdf["ratings"])])
            order = np.lexsort(rows.T[::-1])
            rows = rows[order]
            was_current = order < len(current)
            group_starts = np.flatnonzero(
                np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            )
            current = rows[np.append(group_starts[1:], len(rows)) - 1]
            count_deltas = 1 - np.add.reduceat(
                was_current.astype(np.int64), group_starts
            )
            sum_deltas = current[:, 3] - np.add.reduceat(
                rows[:, 3] * was_current, group_starts
            )
            if (changed := sum_deltas != 0).any():
                deltas = np.column_stack([current[:, 1], count_deltas, sum_deltas])[
                    changed
                ]
                yield pd.DataFrame(
                    deltas, columns=["item_id", "rater_count", "rating_sum"]
                )
        state.update((current.astype("<i8").tobytes(),))

    by_bucket = _pack_ratings(ratings_df, buckets).groupBy("bucket")
    return by_bucket.applyInPandasWithState(
        update_state,
        outputStructType="item_id bigint, rater_count bigint, rating_sum bigint",
        stateStructType="ratings binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _pack_ratings(ratings_df: DataFrame, buckets: int) -> DataFrame:
    """Serialize each partition's ratings into a few matrices per ``bucket``, using the state's binary layout.

    A bucket's entire state is sent to Python and re-sorted for every Arrow batch of its rows.
    With one row per rating, that cost would be quadratic in the bucket size.
    """

    def serialize_by_bucket(chunks):
        rows = np.concatenate(chunks, dtype="<i8")
        rows = rows[np.argsort(rows[:, 0])]
        bucket_ids, bucket_starts = np.unique(rows[:, 0], return_index=True)
        blobs = [
            matrix.tobytes() for matrix in np.split(rows[:, 1:], bucket_starts[1:])
        ]
        return pd.DataFrame({"bucket": bucket_ids, "ratings": blobs})

    def pack_partition(pdf_iter):
        buffer, row_count = [], 0
        for pdf in pdf_iter:
            buffer.append(pdf.to_numpy(np.int64))
            row_count += len(pdf)
            if row_count >= _RATINGS_PACKED_AT_ONCE:
                yield serialize_by_bucket(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield serialize_by_bucket(buffer)

    epoch_day = F.coalesce(F.unix_date("rated_on"), F.lit(_NULL_DAY_SENTINEL))
    bucket = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(buckets)).alias("bucket")
    bucketed_df = ratings_df.withColumn("day", epoch_day).select(
        bucket, *_MATRIX_COLUMNS
    )
    return bucketed_df.mapInPandas(pack_partition, "bucket bigint, ratings binary")
