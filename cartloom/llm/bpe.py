"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

Both are column functions and need no shuffle. Each task pre-tokenizes its texts into slices with
vectorized operations, and runs BPE merges only on slices that are not already cached.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartloom.llm.batches import Texts, lengths_to_offsets, iter_chunks
from cartloom.llm.pretokenize import PreTokenizer, SliceCache

# Slices up to this length use the vectorized merge, which is quadratic in slice length. Longer ones use a heap.
SHORT_SLICE_BYTES = 32
_NO_MERGE = np.iinfo(np.int32).max
_ENCODED_TYPE = pa.struct(
    [("ids", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32()))]
)
_ROUND_TRIP_TYPE = pa.struct([_ENCODED_TYPE["ids"], ("decoded", pa.binary())])


class BytePairCodec:
    """A BPE codec in which a token's id is its merge rank. The adjacent pair with the lowest rank merges first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must rank all 256 single bytes.")
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text into a struct of token ``ids`` and their starting byte ``offsets``.

        There are no special tokens. Null or empty text produces no ids, and invalid UTF-8 is
        replaced with U+FFFD. Texts and slices are encoded whole, with no length limit.
        """
        return self._over_texts(
            text, _ENCODED_TYPE, lambda ids, offsets: [ids, offsets]
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the ``ids`` from ``encode`` and the bytes ``decoded`` from those ids and their offsets.

        Encoding and decoding in a single UDF needs one Python worker per task instead of two.
        """
        return self._over_texts(
            text,
            _ROUND_TRIP_TYPE,
            lambda ids, offsets: [ids, _decode_tokens(self._tokens, ids, offsets)],
        )

    def decode(self, ids: Column | str, offsets: Column | str | None = None) -> Column:
        """Decode an array of token ids to bytes. A partial text may begin or end mid-character.

        The result is null if the array is null or contains a null or unknown id. If the ``offsets``
        from encoding are given, it is also null when their spacing does not match the token lengths,
        which detects ids from a different vocabulary.
        """
        vocab = self._tokens

        @F.arrow_udf("binary")
        def decode_ids(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for id_lists, offset_lists in batches:
                for chunk in iter_chunks(id_lists):
                    yield _decode_tokens(vocab, id_lists[chunk], offset_lists[chunk])

        if offsets is None:
            return decode_ids(ids, F.lit(None).cast("array<int>"))
        return F.when(F.size(ids) == F.size(offsets), decode_ids(ids, offsets))

    def merge_slices(self, slices: list[bytes]) -> list[bytes]:
        """Encode each slice as little-endian 32-bit token ids. A slice in the vocabulary maps directly to its id."""
        encoded, short_by_length = {}, {}
        for text in slices:
            if text in self._ranks:
                encoded[text] = self._ranks[text].to_bytes(4, "little")
            elif len(text) > SHORT_SLICE_BYTES:
                encoded[text] = np.array(self._merge_by_heap(text), "<u4").tobytes()
            else:
                short_by_length.setdefault(len(text), []).append(text)
        encoded.update(self._merge_side_by_side(short_by_length))
        return [encoded[text] for text in slices]

    def _over_texts(
        self,
        text: Column | str,
        result_type: pa.StructType,
        build_fields: Callable[..., list[pa.Array]],
    ) -> Column:
        """Encode texts in chunks, calling ``build_fields`` on the id and offset lists to build the result's fields."""
        token_lengths = np.diff(Texts.of(self._tokens).bounds)

        @F.arrow_udf(from_arrow_type(result_type))
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = SliceCache(self.merge_slices)
            for batch in batches:
                for chunk in iter_chunks(batch):
                    texts = Texts.of(batch[chunk])
                    ids, bounds = cache.ids(texts, self._splitter.slice_starts(texts))
                    offsets = _relative_offsets(
                        lengths_to_offsets(token_lengths[ids]), bounds
                    )
                    lists = [
                        pa.ListArray.from_arrays(bounds, values.astype(np.int32))
                        for values in (ids, offsets)
                    ]
                    yield pa.StructArray.from_arrays(
                        build_fields(*lists), type=result_type
                    )

        return encode_texts(F.make_valid_utf8(text))

    def _merge_side_by_side(
        self, slices_by_length: Mapping[int, list[bytes]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Run vectorized BPE, merging one pair per matrix row per step. Add shorter slices as the matrix narrows."""
        max_length = max(slices_by_length, default=0)
        texts = np.empty(0, object)
        ids = np.empty((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            new_slices = slices_by_length.get(width, [])
            texts = np.append(texts, np.array(new_slices, object))
            ids = np.vstack(
                [
                    ids,
                    self._byte_ids[
                        np.frombuffer(b"".join(new_slices), np.uint8)
                    ].reshape(-1, width),
                ]
            )
            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            pair_indices = np.searchsorted(self._pairs, pairs)
            ranks = np.where(
                self._pairs[pair_indices] == pairs,
                self._merged[pair_indices],
                _NO_MERGE,
            )
            min_ranks = ranks.min(axis=1, initial=_NO_MERGE)
            done = min_ranks == _NO_MERGE
            yield from zip(
                texts[done], map(np.ndarray.tobytes, ids[done].astype("<u4"))
            )
            if width > 1:
                texts = texts[~done]
                ids = ids[~done]
                merge_pos = ranks[~done].argmin(axis=1)
                ids = np.where(
                    np.arange(width - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
                )
                ids[np.arange(len(merge_pos)), merge_pos] = min_ranks[~done]

    def _merge_by_heap(self, text: bytes) -> list[int]:
        """Run BPE on one long slice using a linked list of tokens and a min-heap of pairs, skipping stale entries."""
        size = len(text)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if start >= 0 and end <= size and text[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[text[start:end]], start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle is not None and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_start[start], end)
                push_candidate(start, next_start[end])
        return [
            self._ranks[text[start : next_start[start]]]
            for start in range(size)
            if next_start[start] is not None
        ]


def _relative_offsets(token_bounds: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return each token's byte offset relative to the start of its text."""
    return token_bounds[:-1] - np.repeat(
        token_bounds[text_bounds[:-1]], np.diff(text_bounds)
    )


def _decode_tokens(
    vocab: pa.Array, id_lists: pa.Array, offset_lists: pa.Array
) -> pa.Array:
    """Concatenate the tokens of each id list. The last entry of ``vocab`` is a null sentinel for unknown ids."""
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    bounds = lengths_to_offsets(counts)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocab.take(np.where((ids >= 0) & (ids < len(vocab)), ids, len(vocab) - 1))
    decoded = Texts.of(tokens)
    is_invalid_token = tokens.is_null().to_numpy(zero_copy_only=False)

    has_offsets = pc.list_value_length(offset_lists).fill_null(-1).to_numpy() == counts
    offset_deltas = np.zeros(len(ids), np.int64)
    expected_offsets = (
        offset_lists.filter(has_offsets).flatten().fill_null(-1).to_numpy()
    )
    offset_deltas[has_offsets[row_indices]] = (
        decoded.bounds[:-1][has_offsets[row_indices]] - expected_offsets
    )
    is_invalid_token[1:] |= (offset_deltas[1:] != offset_deltas[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )

    is_valid_row = id_lists.is_valid().to_numpy(zero_copy_only=False)
    is_valid_row[row_indices[is_invalid_token]] = False
    return pc.if_else(
        is_valid_row,
        Texts(decoded.data, decoded.bounds[bounds]).to_arrow().cast(pa.binary()),
        None,
    )
