"""Helpers for processing Arrow text columns as flat NumPy arrays on executors.

Tasks process their input in chunks, so memory use scales with the chunk size or the longest text,
whichever is larger, rather than with the partition size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACE = 0x20


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def packed(cls, values: np.ndarray, bounds: np.ndarray) -> "Texts":
        """View consecutive slices of a numeric array as byte strings. ``bounds`` is in elements, not bytes."""
        return cls(
            np.ascontiguousarray(values).view(np.uint8), bounds * values.itemsize
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow array without copying the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and their byte offsets. The data must be valid UTF-8."""
        code_points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")
        return code_points, np.flatnonzero(self.data & 0xC0 != 0x80)

    def word_starts(self) -> np.ndarray:
        """Return the starting byte offset of each word."""
        is_space = _is_whitespace(self.data)
        follows_space = np.append(True, is_space)
        follows_space[self.bounds] = True
        return np.flatnonzero(follows_space[:-1] & ~is_space)


class Words(NamedTuple):
    """The words of a batch of texts, each followed by exactly one space.

    Word ``w`` begins at ``data[starts[w]]``, and text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Words":
        """Split a string or binary column on ASCII whitespace. Nulls produce no words."""
        texts = Texts.of(column)
        data = np.insert(texts.data, texts.bounds[1:], SPACE)
        is_space = _is_whitespace(data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        data = np.where(is_space, np.uint8(SPACE), data)[is_word_end | ~is_space]
        bounds = np.searchsorted(
            np.flatnonzero(is_word_end), texts.bounds + np.arange(len(texts.bounds))
        )
        return cls(data, np.append(0, np.flatnonzero(data == SPACE) + 1), bounds)


def iter_chunks(column: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``chunk_size`` bytes (or elements, for a list column)."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    row_sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    bounds = find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // chunk_size).tolist()
    return map(slice, bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def members(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - lengths_to_offsets(group_sizes)[group_ids],
    )


def count_set_bits(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count, per group, the bytes that have each of the eight bits set, least significant bit first."""
    histogram = np.bincount(
        group_ids * 256 + values, minlength=num_groups * 256
    ).reshape(num_groups, 256)
    return histogram @ (np.arange(256)[:, None] >> np.arange(8) & 1)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
