"""Read and write WARC records (ISO 28500) in archives with one Zstandard frame per record.

An archive may begin with a skippable frame containing the compression dictionary for its records,
either raw or compressed. Any other skippable frame is an extension, which readers ignore.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

import zstandard

from cartloom.llm.file_bytes import FileBytes

SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
# A frame that decompresses beyond this size is too large for a column value and is reported as corrupt.
MAX_RECORD_BYTES = 1 << 30

# Header fields required for all records, and additional fields required for specific record types.
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

_BLANK_LINE = b"\r\n\r\n"
_FEED_BYTES = 1 << 13
_FIELD_PATTERN = re.compile(r"([!#-'*+.^-`|~\w-]+):(.*)", re.ASCII)
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"\d{1,18}", re.ASCII)


class CorruptRecordError(ValueError):
    """Raised when a frame or record does not conform to the format."""


class Record(NamedTuple):
    """A parsed frame with lowercase header names. A corrupt frame has only its offset, size and ``error``."""

    offset: int
    frame_bytes: int
    headers: dict[str, str] | None = None
    http_headers: str | None = None
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def render_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a frame that standard Zstandard decoders skip."""
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def read_archive(
    archive: bytes | FileBytes, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Decode and validate every frame, resuming at the next frame header after a decoding failure.

    ``start`` and ``stop`` advance to the next record boundary, so adjacent splits yield each frame exactly once.
    An archive nested in a payload can produce a false boundary. The preceding split then raises ``ValueError``.
    """
    decoder = _load_archive_decoder(archive)
    offset = _find_next_record(decoder, archive, start) if start else 0
    split_end = (
        len(archive) if stop is None else _find_next_record(decoder, archive, stop)
    )
    while offset < split_end:
        end = None
        try:
            magic = int.from_bytes(archive[offset : offset + 4], "little")
            if magic in SKIPPABLE_MAGIC:
                content, end = _read_skippable_frame(archive, offset)
                if magic == DICTIONARY_MAGIC:
                    decoder = _create_decoder(content)
            else:
                record, end = _decode_frame(decoder, archive, offset)
                yield Record(offset, end - offset, *_parse_record(record))
        except (CorruptRecordError, zstandard.ZstdError) as error:
            if (
                end is None
                and (end := archive.find(zstandard.FRAME_HEADER, offset + 1)) < 0
            ):
                end = len(archive)
            yield Record(offset, end - offset, error=str(error))
        offset = end
    if offset > split_end:
        raise ValueError(
            f"The archive cannot be split at byte {stop}: the record there holds another archive."
        )


def _load_archive_decoder(archive: bytes | FileBytes) -> zstandard.ZstdDecompressor:
    """Return a decoder, using the archive's dictionary if it begins with a valid one."""
    if int.from_bytes(archive[:4], "little") == DICTIONARY_MAGIC:
        with suppress(CorruptRecordError, zstandard.ZstdError):
            return _create_decoder(_read_skippable_frame(archive, 0)[0])
    return zstandard.ZstdDecompressor()


def _find_next_record(
    decoder: zstandard.ZstdDecompressor, archive: bytes | FileBytes, offset: int
) -> int:
    """Return the position of the first decodable WARC frame at or after ``offset``, or the archive length if none."""
    while (offset := archive.find(zstandard.FRAME_HEADER, offset)) >= 0:
        with suppress(CorruptRecordError, zstandard.ZstdError):
            if _decode_frame(decoder, archive, offset)[0].startswith(b"WARC/"):
                return offset
        offset += 1
    return len(archive)


def _read_skippable_frame(archive: bytes | FileBytes, offset: int) -> tuple[bytes, int]:
    start = offset + 8
    end = start + int.from_bytes(archive[offset + 4 : start], "little")
    if end > len(archive):
        raise CorruptRecordError("the skippable frame is cut off")
    return archive[start:end], end


def _create_decoder(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary, _ = _decode_frame(zstandard.ZstdDecompressor(), dictionary, 0)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _decode_frame(
    decoder: zstandard.ZstdDecompressor, archive: bytes | FileBytes, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    decompressor = decoder.decompressobj()
    content = bytearray()
    while not decompressor.eof:
        chunk = archive[offset : offset + _FEED_BYTES]
        if not chunk:
            raise CorruptRecordError("the frame is cut off")
        content += decompressor.decompress(chunk)
        offset += len(chunk)
        if len(content) > MAX_RECORD_BYTES:
            raise CorruptRecordError(f"the frame holds over {MAX_RECORD_BYTES} bytes")
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(
    record: bytes,
) -> tuple[dict[str, str], str | None, bytes, str | None]:
    """Return the WARC headers, HTTP headers, payload and payload digest. Revisit records use their declared digest."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("Content-Length does not end the frame's one record")
    http_headers, payload = None, body[:length]
    _verify_digest(headers, "warc-block-digest", digest(payload))
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = payload.partition(_BLANK_LINE)
        http_headers = http_header_bytes.decode("latin-1")
    if headers["warc-type"] == "revisit":
        return (
            headers,
            http_headers,
            payload,
            _get_declared_digest(headers, "warc-payload-digest"),
        )
    return (
        headers,
        http_headers,
        payload,
        _verify_digest(headers, "warc-payload-digest", digest(payload)),
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse and validate WARC headers, joining the values of repeated fields with commas."""
    version, *lines = _FOLDED_LINE_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("the record does not begin with a known WARC version")
    headers = {}
    for field in map(_FIELD_PATTERN.fullmatch, lines):
        if not field:
            raise CorruptRecordError("a header line is no named field")
        name = field[1].lower()
        value = field[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (*MANDATORY_FIELDS, *FIELDS_BY_TYPE.get(headers.get("warc-type"), ())):
        if not headers.get(name):
            raise CorruptRecordError(f"{name} is missing")
    for name, pattern in (
        ("warc-date", _DATE_PATTERN),
        ("content-length", _LENGTH_PATTERN),
    ):
        if not pattern.fullmatch(headers[name]):
            raise CorruptRecordError(f"{name} is malformed")
    return headers


def _get_declared_digest(headers: Mapping[str, str], name: str) -> str | None:
    """Return the header's digest if it is a base32 SHA-1. Other digest formats are not verified."""
    algorithm, _, value = headers.get(name, "").upper().partition(":")
    return value if algorithm == "SHA1" and len(value) == 32 else None


def _verify_digest(headers: Mapping[str, str], name: str, actual: str) -> str:
    if _get_declared_digest(headers, name) not in (None, actual):
        raise CorruptRecordError(f"{name} does not match")
    return actual
