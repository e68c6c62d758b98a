"""Read a corpus from a directory of Parquet tables and locate its tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.storage import paths
from cartloom.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Minimum on-disk size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 1 << 20


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, a file or directory with at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(paths.join(corpus_dir, f"{name}.parquet"))


def read_documents(
    spark: SparkSession, corpus_dir: str, min_task_bytes: int = MIN_TASK_BYTES
) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if needed to use the available cores.

    Spark cannot split a Parquet row group, so a table with a single row group would run as one task.
    A table that would leave half the cores idle is evenly repartitioned and materialized in scratch space.
    """
    df = table(spark, corpus_dir, "documents")
    file_system, path = paths.resolve(
        spark, paths.join(corpus_dir, "documents.parquet")
    )
    content_summary = file_system.getContentSummary(path)
    target_partitions = min(
        spark.sparkContext.defaultParallelism,
        content_summary.getLength() // min_task_bytes,
    )
    if content_summary.getFileCount() > target_partitions:
        return df
    nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        materialize(df.repartition(target_partitions))
        if 0 < nonempty_partitions <= target_partitions // 2
        else df
    )


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents labelled as high quality and not labelled as toxic."""
    return (
        table(spark, corpus_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)
