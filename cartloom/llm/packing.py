"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task tokenizes its documents as a stream and keeps a bounded number of bins (sequences) open.
Only the bins still open when the task ends are shuffled, to be merged with those of other tasks.
"""

import bisect
import itertools
from collections import deque
from collections.abc import Iterable, Iterator
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartloom.llm.batches import iter_chunks
from cartloom.llm.tokenizer import CachedTokenizer
from cartloom.storage.scratch import materialize

# Number of tasks whose leftover bins are merged as one group.
MERGED_TASKS = 8

_TASK_SHIFT = 32
_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INT_COLUMNS),
        ("ids", pa.binary()),
        ("is_leftover", pa.bool_()),
    ]
)


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder, which may be empty."""
        head = self.ids[:length].copy()
        remainder = self.ids[length:]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=remainder
        )


class SequenceBin:
    """A bin that accumulates the pieces of one training sequence."""

    def __init__(self, sequence_id: int, length: int, pieces: Iterable[Piece] = ()):
        self.sequence_id = sequence_id
        self.pieces = list(pieces)
        self.free = length - sum(len(piece.ids) for piece in self.pieces)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(self.free)
        self.pieces.append(head)
        self.free -= len(head.ids)
        return remainder


class BestFitPacker:
    """A best-fit bin packer that keeps at most ``capacity`` bins open, sorted fullest first."""

    def __init__(self, length: int, capacity: int, max_padding: int, first_id: int = 0):
        self.length = length
        self.capacity = capacity
        self.max_padding = max_padding
        self.open: list[SequenceBin] = []
        self._ids = itertools.count(first_id)

    def place(self, piece: Piece) -> Iterator[SequenceBin]:
        """Pack a document and yield any bins closed as a result."""
        while len(piece.ids):
            best_fit_index = bisect.bisect_left(
                self.open, len(piece.ids), key=attrgetter("free")
            )
            if best_fit_index < len(self.open):
                seq_bin = self.open.pop(best_fit_index)
            elif len(self.open) < self.capacity or len(piece.ids) >= self.length:
                seq_bin = SequenceBin(next(self._ids), self.length)
            else:
                seq_bin = self.open.pop(0)
                if seq_bin.free <= self.max_padding:
                    yield seq_bin
                    continue
            piece = seq_bin.fill(piece)
            if seq_bin.free:
                bisect.insort(self.open, seq_bin, key=attrgetter("free"))
            else:
                yield seq_bin


def merge_leftovers(
    bins: Iterable[SequenceBin], length: int, max_padding: int
) -> Iterator[SequenceBin]:
    """Fill the fullest bins from the emptiest until at most one has more than ``max_padding`` free slots."""
    pending = deque(sorted(bins, key=attrgetter("free", "sequence_id")))
    while pending:
        target_bin = pending.popleft()
        while target_bin.free > max_padding and pending:
            source_bin = pending.pop()
            remainder = target_bin.fill(source_bin.pieces.pop())
            remaining_pieces = [
                piece for piece in (*source_bin.pieces, remainder) if len(piece.ids)
            ]
            if remaining_pieces:
                pending.append(
                    SequenceBin(source_bin.sequence_id, length, remaining_pieces)
                )
        yield target_bin


def pack_documents(
    documents: DataFrame,
    tokenizer: CachedTokenizer,
    end_id: int,
    length: int = 2048,
    open_windows: int = 128,
    max_padding: int = 16,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per document piece.

    Each document is tokenized, terminated with ``end_id`` and placed whole in the fullest open bin
    that fits it. If none does and ``open_windows`` bins are open, the fullest is closed: unchanged
    if it has at most ``max_padding`` free slots, and otherwise filled with the start of the
    document. With ``max_padding=length``, only documents longer than a sequence are split.

    The columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (unique per sequence, but not consecutive), ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers. Every token is in exactly one
    piece. Null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are
    packed normally. Other input columns are ignored, and empty input produces empty output.
    """
    if length < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_padding must not be negative."
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.for_task()
        eos = np.array([end_id], "<u4")
        packer = BestFitPacker(
            length,
            open_windows,
            max_padding,
            TaskContext.get().partitionId() << _TASK_SHIFT,
        )
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids, bounds = encode(batch["text"][chunk])
                closed_bins = []
                for doc_id, start, end in zip(
                    batch["doc_id"][chunk].to_pylist(), bounds, bounds[1:]
                ):
                    closed_bins.extend(
                        packer.place(
                            Piece(
                                doc_id,
                                end - start + 1,
                                0,
                                np.append(ids[start:end], eos),
                            )
                        )
                    )
                yield _bins_to_batch(closed_bins, is_leftover=False)
        yield _bins_to_batch(packer.open, is_leftover=True)

    def merge_group(leftovers: pa.Table) -> pa.Table:
        merged_bins = merge_leftovers(
            _table_to_bins(leftovers, length), length, max_padding
        )
        return pa.Table.from_batches([_bins_to_batch(merged_bins, is_leftover=False)])

    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    pieces_df = materialize(texts_df.mapInArrow(pack_partition, schema))
    group_key = F.floor(F.shiftright("sequence_id", _TASK_SHIFT) / MERGED_TASKS)
    merged_df = (
        pieces_df.where("is_leftover")
        .groupBy(group_key)
        .applyInArrow(merge_group, schema)
    )
    return pieces_df.where("NOT is_leftover").union(merged_df).drop("is_leftover")


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``offsets``, and all
    ``ids``. Each sequence is padded to ``length`` unless its token count is a power of two.
    """
    piece = F.struct("offset", "doc_id", "ids")
    n_tokens = F.col("n_tokens")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens).cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        n_tokens,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def _bins_to_batch(bins: Iterable[SequenceBin], is_leftover: bool) -> pa.RecordBatch:
    rows = []
    for seq_bin in bins:
        offset = 0
        for doc_id, doc_tokens, start, ids in seq_bin.pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    seq_bin.sequence_id,
                    offset,
                    ids.tobytes(),
                    is_leftover,
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def _table_to_bins(table: pa.Table, length: int) -> Iterator[SequenceBin]:
    rows = sorted(table.to_pylist(), key=itemgetter("sequence_id", "offset"))
    for sequence_id, sequence_rows in itertools.groupby(
        rows, itemgetter("sequence_id")
    ):
        yield SequenceBin(sequence_id, length, map(_row_to_piece, sequence_rows))


def _row_to_piece(row: dict) -> Piece:
    return Piece(
        row["doc_id"], row["doc_tokens"], row["start"], np.frombuffer(row["ids"], "<u4")
    )
