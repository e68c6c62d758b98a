"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored
cell by cell with one bit per language, so ANDing an n-gram's cells gives a bitmask of the languages
that contain it. For each text, matches are counted per language and corrected for each filter's
false positive rate, and the highest-scoring language is predicted.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.llm.batches import (
    Texts,
    count_set_bits,
    iter_chunks,
    find_run_offsets,
    scrambled,
)
from cartloom.llm.columns import unique_column_name
from cartloom.llm.unicode import CODE_POINTS, has_property
from cartloom.storage.scratch import materialize

UNDETERMINED = "und"
# At the minimum filter size, this many languages take 64 MB.
MAX_LANGUAGES = 256
NUM_HASHES = 2
MIN_CELL_BITS = 21
# Keeps each filter's false positive rate below 5%.
CELLS_PER_NGRAM = 8

_GAP, _LETTER_FLAG = 0, 1 << 21
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_BUFFERED_COUNTS = 1 << 21
# Size in bits of the bitmaps produced by Spark's bitmap_construct_agg.
_BLOCK_CELLS = 1 << 15


class NGramHasher:
    """Hashes lowercased character n-grams, collapsing runs of anything but letters and marks into one separator."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes = frozenset(sizes)
        self._symbols = _build_symbol_table()

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols and per-text offsets, with a separator at both ends of each text."""
        texts = Texts.of(column)
        code_points, byte_offsets = texts.code_points()
        offsets = np.searchsorted(byte_offsets, texts.bounds)
        symbols = np.insert(
            self._symbols.take(code_points), np.repeat(offsets, 2)[1:-1], _GAP
        )
        offsets += 2 * np.arange(len(offsets))
        is_separator = symbols == _GAP
        is_redundant = is_separator & np.roll(is_separator, 1)
        is_redundant[offsets[:-1]] = False
        return symbols[~is_redundant], offsets - np.searchsorted(
            np.flatnonzero(is_redundant), offsets
        )

    def hashes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the 64-bit hashes in text order and the number of n-grams per text."""
        rolling_hashes = np.ones(len(symbols), np.uint64)
        is_valid = np.ones(len(symbols), bool)
        for size in range(1, max(self.sizes) + 1):
            rolling_hashes += np.roll(symbols, 1 - size)
            rolling_hashes *= _HASH_MULTIPLIER
            if size in self.sizes:
                yield rolling_hashes[is_valid], np.maximum(
                    np.diff(offsets) - size + 1, 0
                )
            is_valid[np.maximum(offsets[1:] - size, offsets[:-1])] = False


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Bit-sliced Bloom filters, one per language, in descending order of training n-gram count.

    ``masks[b, cell]`` holds the bits for languages ``8 * b`` to ``8 * b + 7``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    ngrams: NGramHasher

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the full text, returning a struct of ``lang_pred`` and ``score``.

        The score is the fraction of the text's n-grams found in the predicted language. Ties go to
        the language with more training text. Returns ``und`` with score 0 if the text is null or has
        no letters, or if the model has no languages.
        """

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in iter_chunks(batch):
                    yield self._identified(batch[chunk])

        return identify_language(F.make_valid_utf8(text))

    def _identified(self, column: pa.Array) -> pa.StructArray:
        symbols, offsets = self.ngrams.symbols(column)
        hits = np.zeros((len(column), 8 * len(self.masks)))
        ngram_totals = np.zeros((len(column), 1))
        for hashes, counts in self.ngrams.hashes(symbols, offsets):
            cell_indices = list(_iter_cell_indices(hashes, self.masks.shape[1]))
            row_indices = np.repeat(np.arange(len(column)), counts)
            ngram_totals[:, 0] += counts
            for byte_idx, masks in enumerate(self.masks):
                match_masks = functools.reduce(
                    np.bitwise_and, map(masks.take, cell_indices)
                )
                hits[:, 8 * byte_idx : 8 * byte_idx + 8] += count_set_bits(
                    match_masks, row_indices, len(column)
                )

        fp_rates = self.false_positive_rates
        lang_scores = (
            hits[:, : len(fp_rates)] / np.maximum(ngram_totals, 1) - fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)
        has_letter = np.maximum.reduceat(symbols, offsets[:-1]) >= _LETTER_FLAG
        candidate_scores = np.column_stack(
            [lang_scores, np.where(has_letter, -np.inf, np.inf)]
        )
        lang_pred = pa.array([*self.languages, UNDETERMINED]).take(
            candidate_scores.argmax(axis=1)
        )
        score = lang_scores.max(axis=1, initial=0).clip(0, 1) * has_letter
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])


def train_language_model(
    documents: DataFrame,
    ngram_sizes: Sequence[int] = (2, 3, 5),
    cell_bits: int | None = None,
    min_relative_frequency: float = 0.2,
) -> LanguageModel:
    """Train a model on the full ``text`` of each ``lang``, ignoring duplicates and rows without letters.

    There is no minimum n-gram count. An n-gram is added to each language where its frequency is at
    least ``min_relative_frequency`` times its highest frequency in any language. Without this
    threshold, foreign quotations would eventually add every n-gram to every filter.

    By default, the filters are sized for the language with the most distinct n-grams. ``cell_bits``
    sets a fixed size instead, which can add false positives but never false negatives.
    """
    hasher = NGramHasher(ngram_sizes)
    labelled_df = documents.filter(F.col("lang") != UNDETERMINED).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    deduped_df = labelled_df.distinct()
    partial_counts_df = deduped_df.mapInArrow(
        lambda batches: _count_ngrams(hasher, batches),
        "lang string, gram bigint, n bigint",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang").agg(
        F.sum("n").alias("total"), F.count("*").alias("grams")
    )
    lang_stats = totals_df.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages."
        )
    languages = [row["lang"] for row in lang_stats]
    if cell_bits is None:
        max_distinct_ngrams = max((row["grams"] for row in lang_stats), default=0)
        cell_bits = max(
            MIN_CELL_BITS, (CELLS_PER_NGRAM * max_distinct_ngrams).bit_length()
        )

    frequency = F.col("n") / F.col("total")
    is_typical = frequency >= min_relative_frequency * F.max(frequency).over(
        Window.partitionBy("gram")
    )
    joined_df = counts_df.join(F.broadcast(totals_df), "lang")
    typical_ngrams_df = joined_df.select(
        "lang", "gram", is_typical.alias("is_typical")
    ).filter("is_typical")

    masks = np.zeros(((len(languages) + 7) // 8, 1 << cell_bits), np.uint8)
    set_bit_counts = np.zeros(len(languages))
    for lang, block, bitmap in _build_filter_blocks(
        typical_ngrams_df, 1 << cell_bits
    ).collect():
        lang_idx = languages.index(lang)
        cells = masks[lang_idx // 8, block * _BLOCK_CELLS : (block + 1) * _BLOCK_CELLS]
        is_set = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=len(cells), bitorder="little"
        )
        cells |= is_set << lang_idx % 8
        set_bit_counts[lang_idx] += np.count_nonzero(is_set)
    return LanguageModel(
        tuple(languages),
        masks,
        (set_bit_counts / (1 << cell_bits)) ** NUM_HASHES,
        hasher,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and whose score is at least ``min_score``.

    ``languages`` defaults to all of the model's languages. All columns are preserved, and a null
    ``lang`` is filled with the prediction. Rows whose text is null or has no letters are dropped.
    """
    temp_col = unique_column_name(documents, "language")
    lang_pred = F.col(temp_col)["lang_pred"]
    score = F.col(temp_col)["score"]
    predictions_df = documents.withColumn(
        temp_col, F.explode(F.array(model.identify("text")))
    )
    should_keep = lang_pred.isin(
        list(model.languages if languages is None else languages)
    ) & (score >= min_score)
    return (
        predictions_df.filter(should_keep)
        .withColumn("lang", F.coalesce("lang", lang_pred))
        .drop(temp_col)
    )


def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from code point to symbol.

    Letters map to lowercase with ``_LETTER_FLAG`` set, marks to themselves, and everything else to ``_GAP``.
    """
    table = np.where(has_property("M"), np.arange(CODE_POINTS), _GAP).astype(np.uint32)
    letters = np.flatnonzero(has_property("L"))
    table[letters] = [
        ord(chr(code_point).lower()[0]) | _LETTER_FLAG
        for code_point in letters.tolist()
    ]
    return table


def _iter_cell_indices(hashes: np.ndarray, num_cells: int) -> Iterator[np.ndarray]:
    """Yield the cell indices of ``hashes`` for each hash function. ``num_cells`` must be a power of two."""
    unsigned_hashes = hashes.view(np.uint64)
    for multiplier in scrambled(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)) | 1:
        yield (unsigned_hashes * multiplier >> 65 - num_cells.bit_length()).view(
            np.int64
        )


def _build_filter_blocks(ngrams_df: DataFrame, num_cells: int) -> DataFrame:
    """Build each language's Bloom filter as one bitmap per block, so no single task aggregates a whole language."""

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell_indices in _iter_cell_indices(batch["gram"].to_numpy(), num_cells):
                blocks, positions = np.divmod(cell_indices, _BLOCK_CELLS)
                yield pa.record_batch(
                    {"lang": batch["lang"], "block": blocks, "place": positions}
                )

    positions_df = ngrams_df.mapInArrow(
        compute_bit_positions, "lang string, block bigint, place bigint"
    )
    return positions_df.groupBy("lang", "block").agg(
        F.bitmap_construct_agg("place").alias("bits")
    )


def _count_ngrams(
    hasher: NGramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language, merging and flushing partial counts whenever the buffer fills."""
    buffer: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    buffer_size = 0
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunks(lang_texts):
                hashes = np.concatenate(
                    [
                        hashes
                        for hashes, _ in hasher.hashes(
                            *hasher.symbols(lang_texts[chunk])
                        )
                    ]
                )
                ngrams, counts = np.unique(hashes, return_counts=True)
                buffer.setdefault(lang.as_py(), []).append((ngrams, counts))
                buffer_size += len(ngrams)
                if buffer_size > _MAX_BUFFERED_COUNTS:
                    yield from map(_merge_counts, buffer, buffer.values())
                    buffer, buffer_size = {}, 0
    yield from map(_merge_counts, buffer, buffer.values())


def _merge_counts(
    lang: str, parts: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ngrams, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(ngrams, kind="stable")
    run_starts = find_run_offsets(ngrams[order])[:-1]
    ngrams = ngrams[order[run_starts]].view(np.int64)
    counts = np.add.reduceat(counts[order], run_starts)
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
    )
