from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartloom.llm import corpus, queries, sharding
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import assert_same_rows, executed_plan, make_df


def reference_prefixes(rows, limit, prefix=""):
    """Recursively split (id, hash bits, size) rows by hash prefix until each bucket fits the limit or has one hash."""
    if (
        sum(size for _, _, size in rows) <= limit
        or len({bits for _, bits, _ in rows}) == 1
    ):
        return [(doc_id, prefix, size) for doc_id, _, size in rows]
    buckets = {
        prefix + bit: [row for row in rows if row[1].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        row
        for child_prefix, bucket in buckets.items()
        for row in reference_prefixes(bucket, limit, child_prefix)
    ]


@pytest.mark.parametrize("limit", [3000, 10**9])
def test_only_oversized_buckets_are_split(spark, any_corpus, limit):
    documents_df = corpus.table(spark, any_corpus, "documents")
    hashed_rows = documents_df.select(
        "doc_id", F.xxhash64("doc_id", "text"), "text"
    ).collect()
    keys = [
        (doc_id, f"{doc_hash % (1 << 64):064b}", len((text or "").encode()))
        for doc_id, doc_hash, text in hashed_rows
    ]
    sharded_df = sharding.assign_shards(documents_df, limit)
    assert set(sharded_df.columns) == {*documents_df.columns, "shard"}
    assert_same_rows(
        sharded_df.select("doc_id", "shard.prefix", "shard.n_bytes"),
        reference_prefixes(keys, limit),
    )


def test_duplicate_rows_overflow_into_pages(spark, many_tasks):
    rows = (
        [(1, "x" * 30)] * 100
        + [(2, "y" * 500)] * 2
        + [(None, generate_text(n, 3)) for n in range(200)]
    )
    page_sizes = Counter()
    shards = (
        sharding.assign_shards(make_df(spark, "doc_id bigint, text string", rows), 100)
        .select("shard.*")
        .collect()
    )
    for shard in shards:
        page_sizes[shard["shard_id"], shard["page"]] += shard["n_bytes"]
    assert len(shards) == len(rows) and max(shard["page"] for shard in shards) == 33
    assert [size for size in page_sizes.values() if size > 100] == [500, 500]


def test_bucket_at_size_limit_is_not_split(spark):
    documents_df = make_documents_df(spark, ["é" * 5] * 4)
    assert_same_rows(sharding.build_shard_directory(documents_df, 40), [(1, 0, 4, 40)])
    assert sharding.build_shard_directory(documents_df, 39).count() > 1


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    documents_df = make_documents_df(spark, [generate_text(n, 20) for n in range(60)])
    sharding.write_shards(documents_df, str(tmp_path / "shards"), 1500)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    sizes = written_df.groupBy("shard").agg(F.sum(F.octet_length("text"))).collect()
    assert len(sizes) == len(written_df.inputFiles()) > 3 and all(
        size <= 1500 for _, size in sizes
    )
    assert_same_rows(written_df.drop("shard"), documents_df)


def test_document_shards_matches_assignments_and_writes_all_texts(spark, any_corpus):
    documents_df = corpus.table(spark, any_corpus, "documents")
    actual_df = queries.document_shards(spark, any_corpus, 100_000)
    expected_df = sharding.assign_shards(documents_df, 100_000).select(
        "doc_id", "shard.*"
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
    files = [path for path in actual_df.inputFiles() if "/shard=" in path]
    assert len(files) == expected_df.select("shard_id", "page").distinct().count()
    assert_same_rows(
        spark.read.schema("doc_id bigint, text string").parquet(*files),
        documents_df.select("doc_id", "text"),
    )


def test_assign_shards_avoids_python_udfs_and_cross_joins(spark, sample_corpus):
    plan = executed_plan(
        sharding.assign_shards(
            corpus.table(spark, sample_corpus, "documents"), 16 << 20
        )
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_document_shards_avoids_python_udfs_and_cross_joins(spark, sample_corpus):
    plan = executed_plan(queries.document_shards(spark, sample_corpus))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
