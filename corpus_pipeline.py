"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm import corpus, language, packing, simhash, substrings
from cartloom.llm.columns import unique_column_name
from cartloom.llm.quality import QualityModel
from cartloom.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from cartloom.llm.tokenizer import CachedTokenizer
from cartloom.session import build_session
from cartloom.storage.scratch import new_folder, temporary_results


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the language labels, drop null, letterless or unrecognized texts, and fill null ``lang`` values."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to the documents labelled as trusted."""
    model = QualityModel.fit(docs, corpus.read_trusted_ids(spark, sf_dir))
    return docs.filter(model.keeps("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each group of exact or near duplicates. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, update ``n_chars``, and drop texts that lose every word.

    Rows with nothing removed, including null and blank texts, are left unchanged.
    """
    temp_column = unique_column_name(docs, "dedup")
    dedup = F.col(temp_column)
    is_unchanged = dedup["n_removed"] == 0
    deduplicated_df = substrings.deduplicate_substrings(docs, into=temp_column).filter(
        is_unchanged | (dedup["n_removed"] < dedup["n_words"])
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length(dedup["text"]))
    return deduplicated_df.withColumns(
        {"text": dedup["text"], "n_chars": n_chars}
    ).drop(temp_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 2048-token sequences as checksummed pieces. A null text yields only the end token."""
    pieces = packing.pack_documents(
        docs,
        CachedTokenizer(corpus.resolve_tokenizer_path(PACKING_TOKENIZER)),
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = new_folder(spark, name)
        with temporary_results(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
