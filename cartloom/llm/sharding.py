"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only built-in Spark functions.

A bucket holds the documents whose hash starts with its prefix. It splits on the next bit only while
it exceeds the size limit, so as the corpus grows, only shards that overflow are split. A bucket's
id is a leading 1 bit followed by its prefix: the root is 1, and ``n`` splits into ``2n`` and ``2n + 1``.
"""

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.llm.columns import unique_column_name, skew_join
from cartloom.operators.ranking import with_row_number
from cartloom.storage.scratch import materialize

HASH_BITS = 62
# The first pass sizes buckets this many bits past the expected depth; each later pass goes this many deeper.
SPARE_BITS = 4


def build_shard_directory(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty leaf buckets as ``shard_id``, ``depth`` (prefix bits), ``n_rows`` and ``n_bytes``.

    A bucket exceeds ``max_bytes`` only if it cannot be split: it holds one document or duplicates of one row.
    Each pass aggregates a range of depths; only rows in buckets that are still oversized need another pass.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    pending = materialize(
        documents.select(_row_hash().alias("hash"), _size().alias("n_bytes"))
    )
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    max_depth = math.ceil(total_bytes / max_bytes).bit_length() + SPARE_BITS
    leaves = []
    while True:
        max_depth = min(max_depth, HASH_BITS)
        buckets = materialize(
            _compute_bucket_sizes(pending, min_depth, max_depth, max_bytes)
        )
        split = buckets.filter("splits")
        unsplit = buckets.filter("NOT splits").drop("splits")
        new_leaves = skew_join(
            unsplit,
            split.select("shard_id"),
            {"shard_id": F.shiftright("shard_id", 1)},
            "left_semi",
        )
        leaves += [new_leaves, unsplit.filter("depth = 0")]
        oversized = split.filter(F.col("depth") == max_depth).select("shard_id")
        if oversized.isEmpty():
            return materialize(
                functools.reduce(DataFrame.union, leaves).hint("rebalance")
            )
        pending = materialize(
            skew_join(
                pending,
                oversized,
                {"shard_id": _bucket_id(F.col("hash"), max_depth)},
                "left_semi",
            )
        )
        min_depth = max_depth
        max_depth = max_depth + SPARE_BITS


def assign_shards(
    documents: DataFrame, max_bytes: int, output_col: str = "shard"
) -> DataFrame:
    """Add or replace ``output_col`` with a struct of ``shard_id``, ``prefix``, ``page`` and the row's ``n_bytes``.

    Row size is the UTF-8 byte length of the text, or 0 if null. The hash covers id and text, so null and
    duplicate ids do not cause skew. Exact duplicate rows that overflow their bucket go to overflow pages;
    all other rows get page 0. Each ``shard_id`` and ``page`` therefore holds at most ``max_bytes``, except
    that an oversized document gets a page of its own. An empty table produces no shards.
    """
    buckets = build_shard_directory(documents, max_bytes)
    overflows = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    n_buckets, has_overflow = buckets.agg(F.count("*"), F.max(overflows)).first()
    slot_bits = n_buckets.bit_length()

    temp_cols = {
        label: unique_column_name(documents, label)
        for label in ("hash", "size", "bucket", "copy")
    }
    row_hash, size, bucket, row_num = map(F.col, temp_cols.values())
    entry = F.struct("shard_id", "depth", overflows.alias("overflows")).alias(
        temp_cols["bucket"]
    )
    slots = buckets.select(F.explode(_directory_slots(slot_bits)).alias("slot"), entry)
    hashed = documents.withColumns(
        {temp_cols["hash"]: _row_hash(), temp_cols["size"]: _size()}
    )
    assigned = skew_join(
        hashed, slots, {"slot": _bucket_id(row_hash, slot_bits)}, "inner"
    )
    assigned = assigned.filter(
        _bucket_id(row_hash, bucket["depth"]) == bucket["shard_id"]
    )

    paged = assigned.filter(~bucket["overflows"]).withColumn(
        temp_cols["copy"], F.lit(1)
    )
    if has_overflow:
        duplicates = assigned.filter(bucket["overflows"]).withColumn(
            temp_cols["copy"], F.monotonically_increasing_id()
        )
        paged = paged.unionByName(
            with_row_number(
                materialize(duplicates),
                [row_num],
                temp_cols["copy"],
                [temp_cols["hash"]],
            )
        )
    rows_per_page = F.greatest(F.floor(F.try_divide(F.lit(max_bytes), size)), F.lit(1))
    shard = _shard_struct(
        bucket["shard_id"], F.floor((row_num - 1) / rows_per_page), size
    )
    return paged.withColumn(output_col, shard).drop(*temp_cols.values())


def write_shards(documents: DataFrame, path: str, max_bytes: int) -> None:
    """Write one Parquet file per shard to ``<path>/shard=<shard_id>-<page>``. ``path`` must not exist yet."""
    sharded = assign_shards(documents, max_bytes).withColumn(
        "shard", F.concat_ws("-", "shard.shard_id", "shard.page")
    )
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_shards`` output with the given ``schema`` and rebuild the ``shard`` struct of ``assign_shards``."""
    read_schema = StructType(
        [field for field in schema if field.name.lower() != "shard"]
    ).add("shard", "string")
    shard_id, page = (F.split("shard", "-")[part].cast("bigint") for part in (0, 1))
    return (
        spark.read.schema(read_schema)
        .parquet(path)
        .withColumn("shard", _shard_struct(shard_id, page, _size()))
    )


def _shard_struct(shard_id: Column, page: Column, size: Column) -> Column:
    prefix = F.substr(F.bin(shard_id), F.lit(2))
    return F.struct(
        shard_id.alias("shard_id"),
        prefix.alias("prefix"),
        page.alias("page"),
        size.alias("n_bytes"),
    )


def _row_hash() -> Column:
    """Hash a row to its bucket id at the maximum depth."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("bigint"), "text"), 64 - HASH_BITS
    )
    return bits.bitwiseOR(F.lit(1 << HASH_BITS))


def _size() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("bigint")


def _bucket_id(row_hash: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", row_hash, HASH_BITS - F.lit(depth))


def _compute_bucket_sizes(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Roll up bucket sizes from ``max_depth`` to ``min_depth``. The ``splits`` column flags buckets to split."""
    deepest = df.groupBy(_bucket_id(F.col("hash"), max_depth)).agg(
        F.count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    levels = deepest.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    return levels.groupBy(
        _bucket_id(F.col("lowest"), F.col("depth")).alias("shard_id"), "depth"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        ((F.sum("n_bytes") > max_bytes) & (F.min("lowest") < F.max("highest"))).alias(
            "splits"
        ),
    )


def _directory_slots(slot_bits: int) -> Column:
    """Return the directory slots that point to a bucket. Buckets deeper than the directory share a slot."""
    suffix_bits = HASH_BITS - F.col("depth")
    min_hash = F.call_function("shiftleft", F.col("shard_id"), suffix_bits)
    max_hash = min_hash + (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), suffix_bits) - 1
    )
    return F.sequence(_bucket_id(min_hash, slot_bits), _bucket_id(max_hash, slot_bits))
