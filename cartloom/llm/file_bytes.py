"""Buffered random-access reads of large files on executors."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

PAGE_BYTES = 4 << 20

_SEARCH_BYTES = 1 << 16
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileBytes:
    """A file wrapper that supports ``bytes``-style slicing and searching, keeping only one page in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._page_start, self._page = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._page_start or stop > self._page_start + len(self._page):
            self._page_start, self._page = start, self._file.read_at(
                max(stop - start, PAGE_BYTES), start
            )
        return self._page[start - self._page_start : stop - self._page_start]

    def find(self, pattern: bytes, start: int) -> int:
        """Return the offset of the first occurrence of ``pattern`` at or after ``start``, or -1 if not found."""
        for offset in range(start, self._size, _SEARCH_BYTES):
            if (
                index := self[offset : offset + _SEARCH_BYTES + len(pattern) - 1].find(
                    pattern
                )
            ) >= 0:
                return offset + index
        return -1


@contextmanager
def open_bytes(uri: str) -> Iterator[FileBytes]:
    """Open a URI reported by Spark on any file system Arrow supports: mounted, HDFS, S3, GCS or Azure."""
    scheme, _, rest = uri.partition(":")
    file_system, path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )
    with file_system.open_input_file(path) as file:
        yield FileBytes(file)
