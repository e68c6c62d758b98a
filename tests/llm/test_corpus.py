from cartloom.llm import corpus
from tests.support import assert_same_rows


def test_single_row_group_is_repartitioned_to_one_file_per_core_without_data_loss(
    spark, odd_corpus, odd_documents
):
    repartitioned_df = corpus.read_documents(spark, odd_corpus, min_task_bytes=1)
    rows_per_file = [
        count
        for _, count in repartitioned_df.groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert len(rows_per_file) == min(
        spark.sparkContext.defaultParallelism, sum(rows_per_file)
    )
    assert max(rows_per_file) - min(rows_per_file) <= 1
    assert repartitioned_df.dtypes == odd_documents.dtypes
    assert_same_rows(repartitioned_df, odd_documents.collect())


def test_small_or_empty_table_is_read_in_place(spark, odd_corpus, empty_corpus):
    for corpus_dir, min_task_bytes in ((odd_corpus, 1 << 30), (empty_corpus, 1)):
        docs = corpus.read_documents(spark, corpus_dir, min_task_bytes)
        assert (
            docs.inputFiles()
            == corpus.table(spark, corpus_dir, "documents").inputFiles()
        )


def test_table_with_enough_partitions_is_read_in_place(spark, odd_documents, tmp_path):
    odd_documents.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert all(
        str(tmp_path) in file
        for file in corpus.read_documents(
            spark, str(tmp_path), min_task_bytes=1
        ).inputFiles()
    )
