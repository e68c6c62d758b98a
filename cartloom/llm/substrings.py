"""Exact substring deduplication across documents using sharded Aho-Corasick automata.

An *n-gram* is a window of consecutive words. The duplicate n-grams of a large corpus do not fit in one
automaton, and matching every text against every shard would be quadratic, so there are three stages:

1. *Shard.* Documents are hash-partitioned into small blocks, which shuffle short hashes of their n-grams.
   A hash shared by two documents is assigned the first block containing it as its shard, so a shard has
   no more n-grams than a block. Each document is split into candidate spans, each routed to the only
   shard that could match it. Text with no shared hashes cannot match and is skipped.
2. *Verify.* Each shard compares the actual words and keeps the true duplicate passages along with their
   *owner*, the smallest id of a document containing them.
3. *Locate.* The shard's passages are compiled into word-level automata, and the candidates are streamed
   through them.

A skewed shard, such as one whose passage appears in a third of all documents, is salted into block-sized
sub-partitions called *lanes*. Their results are tree-reduced, and each lane compiles its own copy of the
automata. Hashes are only used for routing, so a collision adds a little work but never changes the result.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartloom.llm.batches import (
    Texts,
    Words,
    iter_chunks,
    members,
    find_run_offsets,
    scrambled,
)
from cartloom.llm.columns import document_key, unique_column_name, skew_join
from cartloom.operators.joins import lookup
from cartloom.session import unless_set
from cartloom.storage.scratch import materialize

BLOCK_BYTES = 1 << 20
# Each task compares about this many blocks' worth of hashes. At that size, one 32-bit hash in 1,500 collides.
BLOCKS_PER_BUCKET = 16
MERGED_LANES = 8
PHRASES_PER_STRETCH = 4096
PHRASES_PER_AUTOMATON = 50_000

# Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_DEDUP_RESULT_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", _SPANS_TYPE),
    ]
)


def deduplicate_substrings(
    documents: DataFrame,
    window: int = 13,
    into: str = "dedup",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also appears in a document with a smaller id.

    Preserves all rows and columns, and adds or replaces the struct column ``into`` with the remaining
    ``text``, the original ``n_words``, ``n_removed``, and the ``removed`` spans of word positions. Words
    are removed with their trailing whitespace; all other text is unchanged.

    Matches are evaluated against the original input. Duplicates within a document, or across rows with
    the same id, are kept. Null texts and texts shorter than the window are unchanged, and rows with a
    null id are excluded from matching.

    ``block_bytes`` does not affect the result. An n-gram present throughout the corpus sends one row per
    block to a single task, so increase it for corpora larger than a few terabytes.
    """
    grouped_spans = find_duplicate_spans(documents, window, block_bytes).groupBy(
        *document_key()
    )
    temp_col = unique_column_name(documents, "spans")
    spans_by_doc = grouped_spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(temp_col)
    )
    cleaned = skew_join(documents, spans_by_doc, document_key()).withColumn(
        temp_col, F.explode(F.array(_remove_spans("text", temp_col)))
    )
    text = F.coalesce(F.col(temp_col)["text"].cast("string"), "text")
    return cleaned.withColumn(into, F.col(temp_col).withField("text", text)).drop(
        temp_col
    )


def find_duplicate_spans(
    documents: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the document key and word range ``[start, end)`` of each span to remove. Spans may overlap."""
    if window < 1:
        raise ValueError("window must be positive.")
    key_cols = [expr.alias(name) for name, expr in document_key().items()]
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *key_cols, "text"
    )
    with unless_set(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidates = materialize(_shard_candidates(texts, window, block_bytes))
        lane_count = F.ceil(F.sum(F.length("words")) / block_bytes)
        lanes_per_shard = materialize(
            candidates.groupBy("shard").agg(lane_count.alias("lanes"))
        )
        salt = F.pmod(F.xxhash64(*document_key(), "start"), F.col("lanes"))
        candidates = lookup(candidates, lanes_per_shard, "shard").withColumn(
            "lane", salt
        )
        return materialize(
            _locate_duplicates(
                candidates,
                lookup(
                    _verify_duplicates(candidates, window), lanes_per_shard, "shard"
                ),
                window,
            )
        )


def _shard_candidates(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return each document's candidate duplicate spans with their ``shard``, ``start`` and space-joined ``words``."""
    sizes = texts.groupBy(*document_key(), F.octet_length("text").alias("size")).count()
    total_bytes, max_copies = sizes.agg(F.sum("size"), F.max("count")).first()
    if (max_copies or 0) > 1:
        texts = texts.distinct()
    block_count = math.ceil((total_bytes or 1) / block_bytes)
    buckets = math.ceil(block_count / BLOCKS_PER_BUCKET)

    def group_by_block():
        return texts.withColumn(
            "block", F.pmod(F.xxhash64(*document_key()), F.lit(block_count))
        ).groupBy("block")

    hashes = group_by_block().applyInArrow(
        lambda block: _emit_block_hashes(block, window, buckets),
        "bucket bigint, block bigint, hashes binary",
    )
    shards = hashes.groupBy("bucket").applyInArrow(
        _assign_shards, "block bigint, bucket bigint, hashes binary, shards binary"
    )
    return (
        group_by_block()
        .cogroup(shards.groupBy("block"))
        .applyInArrow(
            lambda block, assignments: _extract_candidates(
                block, assignments, window, buckets
            ),
            "shard bigint, doc_id bigint, text_key bigint, start bigint, words binary",
        )
    )


def _verify_duplicates(candidates: DataFrame, window: int) -> DataFrame:
    """Return each shard's exact duplicate passages and their ``owner``. Each duplicate n-gram is in exactly one."""
    passages = candidates.selectExpr(
        "shard", "lanes", "lane", "doc_id AS owner", "false AS recurs", "words"
    )
    verified = []
    while True:
        lanes = passages.groupBy("shard", "lane")
        passages = materialize(
            lanes.applyInArrow(
                lambda lane: _deduplicate_passages(lane, window), passages.schema
            )
        )
        verified.append(
            passages.where("lanes = 1 AND recurs").select("shard", "owner", "words")
        )
        merged_lane_cols = {
            "lanes": F.ceil(F.col("lanes") / MERGED_LANES),
            "lane": F.floor(F.col("lane") / MERGED_LANES),
        }
        passages = passages.where("lanes > 1").withColumns(merged_lane_cols)
        if passages.isEmpty():
            return functools.reduce(DataFrame.union, verified)


def _locate_duplicates(
    candidates: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Match each lane's candidates against its shard's automata."""
    replicated = passages.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    texts, patterns = (
        df.drop("lanes").groupBy("shard", "lane") for df in (candidates, replicated)
    )
    return texts.cogroup(patterns).applyInArrow(
        lambda lane_texts, lane_patterns: _find_matching_spans(
            lane_texts, lane_patterns, window
        ),
        "doc_id bigint, text_key bigint, start bigint, end bigint",
    )


def _ngram_positions(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and the index of its first word in the flattened word sequence."""
    text_idx, position = members(np.maximum(np.diff(words.bounds) - window + 1, 0))
    return text_idx, words.bounds[text_idx] + position


def _symbols(*parts: Words) -> np.ndarray:
    """Dictionary-encode the words of all parts. Two words share an id if and only if they are equal."""
    all_words = pa.concat_arrays(
        [Texts(part.data, part.starts).to_arrow() for part in parts]
    )
    return all_words.dictionary_encode().indices.to_numpy()


def _merge_ngram_runs(
    words: Words, ngram_starts: np.ndarray, window: int, *keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge consecutive n-grams with equal keys. Return each run's first n-gram index and the run's words."""
    bounds = find_run_offsets(ngram_starts - np.arange(len(ngram_starts)), *keys)
    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[ngram_starts[bounds[:-1]]].tolist(),
        words.starts[ngram_starts[bounds[1:] - 1] + window].tolist(),
    )
    return bounds[:-1], pa.array(
        [data[start:end] for start, end in byte_ranges], pa.binary()
    )


def _ngram_keys(
    words: Words, ngram_starts: np.ndarray, window: int, buckets: int
) -> np.ndarray:
    """Pack each n-gram's bucket (high 32 bits) and hash (low 32 bits), both from one polynomial rolling hash."""
    prefix_sums = np.full(len(words.data), _HASH_BASE, np.uint64).cumprod()
    prefix_sums *= words.data
    prefix_sums = np.append(
        np.uint64(0), prefix_sums.cumsum(out=prefix_sums)[words.starts[1:] - 1]
    )
    inverse_powers = np.full(
        len(words.data), pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()[words.starts[ngram_starts]]
    hashes = scrambled(
        (prefix_sums[ngram_starts + window] - prefix_sums[ngram_starts])
        * inverse_powers
    )
    return ((hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _emit_block_hashes(block: pa.Table, window: int, buckets: int) -> pa.Table:
    """Pack a block's hashes by bucket. Each is emitted once, or twice if several documents in the block share it."""
    words = Words.of(block["text"])
    text_idx, ngram_starts = _ngram_positions(words, window)
    keys = _ngram_keys(words, ngram_starts, window, buckets)
    order = np.argsort(keys)
    keys, text_idx = keys[order], text_idx[order]
    run_starts = find_run_offsets(keys)[:-1]
    keys = np.repeat(
        keys[run_starts],
        1
        + (
            np.minimum.reduceat(text_idx, run_starts)
            < np.maximum.reduceat(text_idx, run_starts)
        ),
    )
    bounds = find_run_offsets(keys >> 32)
    block_ids = pa.repeat(block["block"][0], len(bounds) - 1)
    return pa.table(
        {
            "bucket": keys[bounds[:-1]] >> 32,
            "block": block_ids,
            "hashes": _pack_uint32(keys, bounds),
        }
    )


def _assign_shards(bucket: pa.Table) -> pa.Table:
    """Return each block's duplicate hashes in this bucket. A hash's shard is the smallest block id that emitted it."""
    hashes, blocks = _unpack_uint32(bucket, "hashes", "block")
    entries = np.sort(hashes << 32 | blocks)
    bounds = find_run_offsets(entries >> 32)
    counts = np.diff(bounds)
    is_shared = np.repeat(counts > 1, counts)
    entries, shards = (
        entries[is_shared],
        np.repeat(entries[bounds[:-1]], counts)[is_shared],
    )
    order = np.argsort(entries & 0xFFFFFFFF, kind="stable")
    hashes = entries[order] >> 32
    blocks = entries[order] & 0xFFFFFFFF
    shards = shards[order]
    bounds = find_run_offsets(blocks)
    bucket_ids = pa.repeat(bucket["bucket"][0], len(bounds) - 1)
    columns = [
        blocks[bounds[:-1]],
        bucket_ids,
        _pack_uint32(hashes, bounds),
        _pack_uint32(shards, bounds),
    ]
    return pa.table(columns, ["block", "bucket", "hashes", "shards"])


def _extract_candidates(
    block: pa.Table, assignments: pa.Table, window: int, buckets: int
) -> pa.Table:
    """Extract runs of consecutive n-grams assigned to the same shard."""
    hashes, bucket = _unpack_uint32(assignments, "hashes", "bucket")
    shared_keys, unique_idx = np.unique(bucket << 32 | hashes, return_index=True)
    shards = _unpack_uint32(assignments, "shards", "bucket")[0][unique_idx]

    words = Words.of(block["text"])
    text_idx, ngram_starts = _ngram_positions(words, window)
    keys = _ngram_keys(words, ngram_starts, window, buckets)
    key_idx = np.searchsorted(shared_keys, keys)
    is_shared = np.append(shared_keys, -1)[key_idx] == keys
    text_idx = text_idx[is_shared]
    ngram_starts = ngram_starts[is_shared]
    shard = shards[key_idx[is_shared]]
    position = ngram_starts - words.bounds[text_idx]

    run_starts, runs = _merge_ngram_runs(
        words, ngram_starts, window, text_idx, shard, position // PHRASES_PER_STRETCH
    )
    columns = [
        shard[run_starts],
        *block.select(["doc_id", "text_key"]).take(text_idx[run_starts]).columns,
        position[run_starts],
        runs,
    ]
    return pa.table(columns, ["shard", "doc_id", "text_key", "start", "words"])


def _deduplicate_passages(passages: pa.Table, window: int) -> pa.Table:
    """Merge a lane's distinct n-grams into passages with their smallest ``owner``.

    ``recurs`` flags the passages that also appear under another document id.
    """
    words = Words.of(passages["words"])
    passage_idx, ngram_starts = _ngram_positions(words, window)
    ngram_symbols = np.lib.stride_tricks.sliding_window_view(_symbols(words), window)[
        ngram_starts
    ]
    ngrams = Texts.packed(
        ngram_symbols.ravel(), np.arange(len(ngram_starts) + 1) * window
    ).to_arrow()
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    _, unique_idx = np.unique(ngram_ids, return_index=True)

    doc_ids = passages["owner"].to_numpy()[passage_idx]
    owners = doc_ids[unique_idx]
    is_duplicate = np.zeros(len(unique_idx), bool)
    np.minimum.at(owners, ngram_ids, doc_ids)
    is_duplicate[
        ngram_ids[
            (doc_ids > owners[ngram_ids]) | passages["recurs"].to_numpy()[passage_idx]
        ]
    ] = True

    run_starts, runs = _merge_ngram_runs(
        words,
        ngram_starts[unique_idx],
        window,
        passage_idx[unique_idx],
        owners,
        is_duplicate,
    )
    lane_keys = passages.select(["shard", "lanes", "lane"]).take(
        np.zeros(len(run_starts), np.int64)
    )
    return pa.table(
        [*lane_keys.columns, owners[run_starts], is_duplicate[run_starts], runs],
        passages.column_names,
    )


def _find_matching_spans(
    candidates: pa.Table, passages: pa.Table, window: int
) -> pa.Table:
    """Find the spans of each candidate covered by n-grams whose owner has a smaller document id."""
    texts = Words.of(candidates["words"])
    patterns = Words.of(passages["words"])
    symbols = tuple(_symbols(texts, patterns).tolist())
    text_symbols = symbols[: texts.bounds[-1]]
    pattern_symbols = symbols[texts.bounds[-1] :]

    passage_idx, pattern_starts = _ngram_positions(patterns, window)
    owners = passages["owner"].to_numpy()[passage_idx]
    owner_by_position = np.full(len(text_symbols), np.iinfo(np.int64).max)
    for offset in range(0, len(owners), PHRASES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE
        )
        for pattern_id, start in enumerate(
            pattern_starts[offset : offset + PHRASES_PER_AUTOMATON].tolist(), offset
        ):
            automaton.add_word(pattern_symbols[start : start + window], pattern_id)
        automaton.make_automaton()
        matches = np.fromiter(
            itertools.chain.from_iterable(automaton.iter(text_symbols)), np.int64
        )
        match_ends, pattern_ids = matches.reshape(-1, 2).T
        owner_by_position[match_ends - window + 1] = owners[pattern_ids]

    candidate_idx, ngram_starts = _ngram_positions(texts, window)
    is_duplicate = (
        owner_by_position[ngram_starts] < candidates["doc_id"].to_numpy()[candidate_idx]
    )
    candidate_idx = candidate_idx[is_duplicate]
    ngram_starts = ngram_starts[is_duplicate]
    position = (
        candidates["start"].to_numpy()[candidate_idx]
        + ngram_starts
        - texts.bounds[candidate_idx]
    )
    bounds = find_run_offsets(
        candidate_idx, ngram_starts - np.arange(len(ngram_starts))
    )
    keys = candidates.select(["doc_id", "text_key"]).take(candidate_idx[bounds[:-1]])
    columns = [*keys.columns, position[bounds[:-1]], position[bounds[1:] - 1] + window]
    return pa.table(columns, ["doc_id", "text_key", "start", "end"])


def _remove_spans(text: str, spans: str) -> Column:
    """Build the ``deduplicate_substrings`` struct from a text and its sorted spans. With no spans, ``text`` is null."""

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for chunk in iter_chunks(texts):
                yield pa.array(
                    list(
                        _iter_cleaned_texts(
                            Texts.of(texts[chunk]), span_lists[chunk].to_pylist()
                        )
                    ),
                    _DEDUP_RESULT_TYPE,
                )

    return remove_spans_udf(text, spans)


def _iter_cleaned_texts(
    texts: Texts, span_lists: list[list[dict] | None]
) -> Iterator[tuple]:
    word_starts = texts.word_starts()
    word_bounds = np.searchsorted(word_starts, texts.bounds).tolist()
    for row, spans in enumerate(span_lists):
        starts, merged = word_starts[word_bounds[row] : word_bounds[row + 1]], []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        cleaned_text = None
        if merged:
            begin, end = texts.bounds[row : row + 2]
            offsets = [
                begin,
                *np.append(starts, end)[
                    [bound for span in merged for bound in span.values()]
                ],
                end,
            ]
            cleaned_text = b"".join(
                texts.data[left:right]
                for left, right in zip(offsets[::2], offsets[1::2])
            )
        yield cleaned_text, len(starts), sum(
            span["end"] - span["start"] for span in merged
        ), merged


def _pack_uint32(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each value, producing one binary value per run."""
    return Texts.packed(values.astype("<u4"), bounds).to_arrow().cast(pa.binary())


def _unpack_uint32(
    table: pa.Table, packed_col: str, label_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``_pack_uint32`` column, pairing each value with its row's ``label_col`` value."""
    runs = Texts.of(table[packed_col])
    return runs.data.view("<u4").astype(np.int64), np.repeat(
        table[label_col].to_numpy(), np.diff(runs.bounds) // 4
    )
