"""Tests for reading and writing WARC archives. All records are synthetic, and some are deliberately corrupt."""

import base64
import hashlib
import io
import random

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from cartloom.llm import file_bytes, queries, warc, warc_format
from tests.llm.made_up import generate_text, read_table_rows
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2024-03-01T12:00:00Z\r\n"
    b"warc-target-uri: https://a.example/\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def record_errors(archive):
    records = list(warc_format.read_archive(archive))
    assert all((record.payload == b"hello") != bool(record.error) for record in records)
    return [record.error for record in records]


def make_resource_record(payload):
    headers = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": "<urn:test:2>",
        "WARC-Date": "2024",
    }
    return warc_format.render_record(headers, payload)


def make_corrupt_archive(seed):
    """Build an archive that mixes valid frames with corrupt data and edge cases.

    These include truncated frames, invalid records, extension frames, junk bytes and payloads that contain the
    Zstandard magic number.
    """
    rng = random.Random(seed)
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(n, 30).encode() for n in range(100)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    embedded_magic_frame = compress(
        make_resource_record(
            rng.randbytes(3000) + zstandard.FRAME_HEADER + rng.randbytes(3000)
        )
    )
    assert embedded_magic_frame.count(zstandard.FRAME_HEADER) == 2
    edge_cases = [
        embedded_magic_frame,
        compress(RECORD)[:-7],
        compress(b"no record"),
        warc_format.build_skippable_frame(0x184D2A53, b"x"),
        b"junk",
    ]
    frames = rng.choices([*edge_cases, *[compress(RECORD)] * 8], k=80)
    return b"".join(
        [
            warc_format.build_skippable_frame(
                warc_format.DICTIONARY_MAGIC, dictionary.as_bytes()
            ),
            *frames,
        ]
    )


def test_pages_round_trip_through_archives(spark, any_corpus):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read_table_rows(any_corpus, "pages", "page_id", "html")
    ]
    expected = []
    for page_id, payload in pages:
        original_id = min(
            other_id
            for other_id, other_payload in pages
            if other_payload == payload and other_id is not None
        )
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert_same_rows(queries.archived_pages(spark, any_corpus), expected)


def test_archives_start_with_dictionary_and_decompress_with_standard_decoder(
    spark, tmp_path
):
    pages = [
        (
            n,
            f"https://a.example/{n}",
            generate_text(n, 300) if n % 3 else "<p>é</p>" * (1 + n % 2),
        )
        for n in range(150)
    ]
    archive_dir = tmp_path / "archives"
    warc.write_pages(
        make_df(spark, PAGES_SCHEMA, pages).coalesce(1),
        str(archive_dir),
        min_revisit_bytes=10,
        archive_bytes=10_000,
    )
    decompressed = b""
    for path in archive_dir.glob("*.warc.zst"):
        content = path.read_bytes()
        assert content[:4] == b"\x5d\x2a\x4d\x18"
        dictionary = zstandard.decompress(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
        decompressed += decoder.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)

    records = warc.resolve_revisits(
        warc.read_records(spark, str(archive_dir)), "payload"
    ).collect()
    payloads = {
        row["url"]: (row["original"] or row)["payload"].decode() for row in records
    }
    assert payloads == {url: html for _, url, html in pages}
    assert sum(row["record_type"] == "revisit" for row in records) == 24
    assert len({row["archive"] for row in records}) > 2


def test_duplicate_empty_pages_are_archived(spark, tmp_path):
    warc.write_pages(
        make_df(spark, PAGES_SCHEMA, [(1, None, None)] * 40).coalesce(1),
        str(tmp_path / "archives"),
    )
    records_df = warc.read_records(spark, str(tmp_path / "archives"))
    assert_same_rows(records_df.select("payload", "error"), [(b"", None)] * 40)


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_skips_extension_frames(pack):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(n, 30).encode() for n in range(100)]
    )
    record = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dict_frame = warc_format.build_skippable_frame(
        warc_format.DICTIONARY_MAGIC, pack(dictionary.as_bytes())
    )
    extension_frame = warc_format.build_skippable_frame(0x184D2A53, b"abc")
    first, second = warc_format.read_archive(
        dict_frame + record + extension_frame + record
    )
    assert (first.offset, first.frame_bytes, second.offset) == (
        len(dict_frame),
        len(record),
        len(dict_frame + record) + 11,
    )
    assert (second.payload, second.headers["note"]) == (b"hello", "folded line")
    assert "ictionary" in record_errors(record)[0]


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.0", b"WARC/9.0", "version"),
        (b"Note: folded", b"no field", "no named field"),
        (b"WARC-Record-ID", b"Other", "warc-record-id is missing"),
        (b"warc-target-uri", b"Other", "warc-target-uri is missing"),
        (b"2024-03-01T", b"yesterday", "warc-date is malformed"),
        (b"Length: 5", b"Length: -5", "content-length is malformed"),
        (
            b"Length: 5",
            b"Length: 5\r\nContent-Length: 5",
            "content-length is malformed",
        ),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: 50", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "one record"),
        (b"hello", b"jello", "warc-block-digest does not match"),
    ],
)
def test_invalid_record_is_reported_without_affecting_adjacent_records(
    old, new, reason
):
    prev_error, error, next_error = record_errors(
        b"".join(map(zstandard.compress, [RECORD, RECORD.replace(old, new), RECORD]))
    )
    assert prev_error is None and reason in error and next_error is None


def test_reading_resumes_after_corrupt_frame():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    errors = record_errors(
        corrupt_frame + valid_frame + b"junk" + valid_frame + valid_frame[:-9]
    )
    assert list(map(bool, errors)) == [True, False, True, False, True]
    dict_frame = warc_format.build_skippable_frame(warc_format.DICTIONARY_MAGIC, b"abc")
    assert record_errors(dict_frame[:-1]) == ["the skippable frame is cut off"]
    assert record_errors(b"") == []


@pytest.mark.parametrize("size", [7, 100, 4096, 1 << 20])
def test_byte_range_reads_match_full_read(monkeypatch, size):
    monkeypatch.setattr(file_bytes, "PAGE_BYTES", 300)
    monkeypatch.setattr(file_bytes, "_SEARCH_BYTES", 50)
    content = make_corrupt_archive(seed=size)
    archive = file_bytes.FileBytes(pa.BufferReader(content))
    starts = range(0, len(content), size)
    range_records = [
        record
        for start in starts
        for record in warc_format.read_archive(archive, start, start + size)
    ]
    assert range_records == list(warc_format.read_archive(content))


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large 100%.warc.zst").write_bytes(make_corrupt_archive(seed=1))
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(RECORD))
    split_df, unsplit_df = (
        warc.read_records(spark, str(tmp_path), size).drop("headers")
        for size in (8000, 1 << 20)
    )
    assert split_df.select(F.spark_partition_id()).distinct().count() > 3
    assert_same_rows(split_df, unsplit_df.collect())


def test_splitting_nested_archive_raises():
    random_bytes = random.Random(1).randbytes
    archive = zstandard.compress(
        make_resource_record(
            random_bytes(5000)
            + zstandard.compress(make_resource_record(random_bytes(5000)), -1000)
        ),
        -1000,
    )
    assert [record.error for record in warc_format.read_archive(archive)] == [None]
    with pytest.raises(ValueError, match="cannot be split"):
        list(warc_format.read_archive(archive, 0, 100))
