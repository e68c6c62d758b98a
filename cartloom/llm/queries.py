"""Corpus operators configured with production parameters, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm import corpus, packing, search, sharding, simhash, substrings, warc
from cartloom.llm.bpe import BytePairCodec
from cartloom.llm.columns import expand_struct, split_words
from cartloom.llm.language import train_language_model
from cartloom.llm.quality import QualityModel
from cartloom.llm.tokenizer import CachedTokenizer
from cartloom.storage.scratch import materialize, new_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    tokenizer = CachedTokenizer(
        corpus.resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    pieces = packing.pack_documents(
        corpus.read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    components = simhash.find_near_duplicates(corpus.read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = 16 << 20,
    shard_dir: str | None = None,
) -> DataFrame:
    """Write all documents to shards of at most ``max_bytes`` of text and return each document's shard assignment.

    Shards are written to ``shard_dir``, which must not exist yet, or to scratch space by default.
    """
    documents = corpus.table(spark, data_dir, "documents")
    shard_dir = shard_dir or new_folder(spark, "shards")
    sharding.write_shards(documents, shard_dir, max_bytes)
    return sharding.read_shards(spark, shard_dir, documents.schema).select(
        "doc_id", "shard.*"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and symbol counts, trusted-to-raw log ratio and filter decision."""
    documents = corpus.read_documents(spark, data_dir)
    model = QualityModel.fit(documents, corpus.read_trusted_ids(spark, data_dir))
    scored = documents.select("doc_id", expand_struct(model.assess("text")))
    return scored.select(*scored.drop("log_ratio").columns, "log_ratio")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` inner products for each id divisible by ``query_every``, quantizing embeddings to 1/64."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and return each page's record metadata.

    Archives are written to ``archive_dir``, or to scratch space by default. A corrupt record fails the query.
    """
    archive_dir = archive_dir or new_folder(spark, "archives")
    warc.write_pages(corpus.table(spark, data_dir, "pages"), archive_dir)
    corrupt_record_error = F.raise_error(
        F.concat_ws(" ", "archive", F.lit("at"), "offset", "error")
    )
    page_id = F.col("headers")[warc.PAGE_ID_FIELD.lower()].cast("bigint")
    records = warc.read_records(spark, archive_dir).select(
        F.when(F.isnull("error"), page_id)
        .otherwise(corrupt_record_error)
        .alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return warc.resolve_revisits(
        materialize(records), "page_id", "payload_bytes"
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        corpus.resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    encoded = corpus.read_documents(spark, data_dir).select(
        "doc_id", expand_struct(codec.round_trip("text"))
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def words_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a digest of the remaining text."""
    deduplicated = substrings.deduplicate_substrings(
        corpus.read_documents(spark, data_dir)
    )
    text_digest = F.sha2(F.concat_ws(" ", split_words("dedup.text")), 256)
    return deduplicated.select(
        "doc_id", "dedup.n_words", "dedup.n_removed", text_digest.alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, selected by id hash, are held out from training."""
    documents = corpus.read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(documents.filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), expand_struct(model.identify("text"))
    )
