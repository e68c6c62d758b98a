"""Read and write Zstandard-compressed WARC web archives.

I/O goes through Spark's built-in file sources, so any file system Spark supports can be used and task
retries do not create duplicate files. Archives too large for a single column value, such as those from
other crawlers, are read in byte ranges through Arrow's file systems instead.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartloom.llm import warc_format
from cartloom.llm.batches import CHUNK_BYTES, iter_chunks
from cartloom.llm.columns import skew_join
from cartloom.llm.file_bytes import open_bytes
from cartloom.operators.joins import lookup
from cartloom.storage import paths
from cartloom.storage.scratch import materialize

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DICTIONARY_BYTES = 64 << 10
# Each task buffers this many bytes of its first records and trains its compression dictionary on their prefixes.
TRAINING_BYTES = 2 << 20
_SAMPLE_BYTES, _MIN_SAMPLES = 16 << 10, 32

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_TYPE = pa.struct(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("frame_bytes", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)


def read_records(
    spark: SparkSession, directory: str, split_bytes: int = 128 << 20
) -> DataFrame:
    """Read the ``*.warc.zst`` files in a directory, returning one row per frame.

    The columns are ``archive``, ``offset`` and ``frame_bytes``; the ``headers`` map with lowercase keys
    and the derived ``record_id``, ``record_type``, ``url`` and ``refers_to``; and ``http_headers``,
    ``payload`` and ``payload_digest`` (base32 SHA-1). Revisit records have an empty payload and the
    original payload's digest.

    Checksums, mandatory fields, lengths and digests are validated. An invalid frame produces a row with
    its location and an ``error``, and subsequent frames are still read. Empty files produce no rows.

    Archives larger than ``split_bytes`` are split across tasks in byte ranges of that size. Each task
    loads the dictionary and streams its range, and the combined result matches a sequential read.
    """

    def read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _iter_record_batches(
                    path, warc_format.read_archive(content.as_py())
                )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, uri, start in zip(*batch.to_pydict().values()):
                with open_bytes(uri) as archive:
                    yield from _iter_record_batches(
                        path,
                        warc_format.read_archive(archive, start, start + split_bytes),
                    )

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(directory)
    )
    size = F.col("length")
    schema = from_arrow_type(_RECORD_TYPE)
    records = (
        archives.where(size <= split_bytes)
        .select("path", "content")
        .mapInArrow(read_whole_files, schema)
    )
    split_offsets = F.explode(F.sequence(F.lit(0), size - 1, F.lit(split_bytes)))
    splits = archives.where(size > split_bytes).select(
        "path", "_metadata.file_path", split_offsets
    )
    if n_splits := splits.count():
        records = records.union(
            splits.repartition(n_splits).mapInArrow(read_splits, schema)
        )
    fields = {
        "record_id": "record-id",
        "record_type": "type",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    return records.withColumns(
        {name: F.col("headers")[f"warc-{field}"] for name, field in fields.items()}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of each revisit's referenced response; null for other rows."""
    responses = records.where("record_type = 'response'").groupBy("record_id")
    originals = responses.agg(F.min(F.struct(*columns)).alias("original"))
    # Give non-revisit rows a unique join key that never matches; null keys would skew them into one partition.
    join_key = F.expr(
        "coalesce(CASE WHEN record_type = 'revisit' THEN refers_to END, '-' || record_id)"
    )
    return skew_join(records.drop("original"), originals, {"record_id": join_key})


def write_pages(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives of about ``archive_bytes``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest id (nulls last) become response records
    and the rest become revisit records. Invalid URL characters are percent-encoded, and a missing URL
    becomes ``about:blank``. Other columns are ignored. The directory must not already exist.
    ``captured_at`` defaults to the current time.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    canonical_page = F.min(
        F.struct(F.isnull("page_id").alias("is_unnamed"), "page_id", "url")
    ).alias("first")
    content_groups = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .select("content", "page_id", "url")
        .groupBy("content")
    )
    duplicates = materialize(
        content_groups.agg(canonical_page, F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first")
    ).alias("original")
    output_pages = lookup(payloads, duplicates, "content").select(
        "page_id", "url", "payload", original
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (
            page
            for batch in batches
            for chunk in iter_chunks(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        for archive in _build_archives(
            (_render_page_record(**page, date=date) for page in partition_pages),
            archive_bytes,
        ):
            yield pa.record_batch([pa.array([archive], pa.binary())], ["archive"])

    # The text sink writes each row's bytes verbatim and appends a line separator, so use an empty skippable frame.
    separator = warc_format.build_skippable_frame(
        warc_format.SKIPPABLE_MAGIC[0]
    ).decode("ascii")
    archives = output_pages.mapInArrow(build_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        directory, compression="none", lineSep=separator
    )
    _rename_archives(pages.sparkSession, directory)


def _iter_record_batches(
    path: str, records: Iterator[warc_format.Record]
) -> Iterator[pa.RecordBatch]:
    while chunk := _take_by_size(
        records,
        CHUNK_BYTES,
        lambda record: record.frame_bytes + len(record.payload or b""),
    ):
        yield pa.RecordBatch.from_struct_array(
            pa.array([(path, *record) for record in chunk], _RECORD_TYPE)
        )


def _render_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = warc_format.digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_FIELD] = page_id
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest, date
        )
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    return warc_format.render_record(
        headers, http_headers if original else http_headers + payload
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_SAFE_CHARACTERS)


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield complete archives: a dictionary, if there are enough records to train one, then one frame per record."""
    training_records = _take_by_size(records, TRAINING_BYTES, len)
    dictionary, dictionary_frame = None, b""
    if len(training_records) >= _MIN_SAMPLES:
        samples = [record[:_SAMPLE_BYTES] for record in training_records]
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
        dictionary_frame = warc_format.build_skippable_frame(
            warc_format.DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, itertools.chain(training_records, records))
    while archive_frames := _take_by_size(frames, archive_bytes, len):
        yield b"".join([dictionary_frame, *archive_frames])


def _take_by_size(
    items: Iterator, target_size: int, size_fn: Callable[..., int]
) -> list:
    """Take items from an iterator until their total size reaches ``target_size``. The last item may overshoot it."""
    chunk = []
    for item in items:
        chunk.append(item)
        target_size -= size_fn(item)
        if target_size <= 0:
            break
    return chunk


def _rename_archives(spark: SparkSession, directory: str) -> None:
    """Replace the text sink's ``.txt`` suffix with the WARC suffix on committed files."""
    for name in paths.list_names(spark, directory):
        if name.endswith(".txt"):
            paths.rename(
                spark,
                paths.join(directory, name),
                paths.join(directory, name.removesuffix(".txt") + SUFFIX),
            )
