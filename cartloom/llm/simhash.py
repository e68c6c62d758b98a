"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based filtering.

Documents with identical fingerprints are grouped first. Distinct fingerprints are then bucketed so
that every close pair shares at least one bucket (Manku et al., 2007). Within a bucket, each
fingerprint's Hamming distances to fixed pivots are computed. By the triangle inequality, the difference
in any pivot distance is a lower bound on a pair's distance, so pairs whose bound exceeds the threshold
are pruned and the rest are verified. Each task emits a spanning forest instead of all matching pairs.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.batches import (
    Words,
    count_set_bits,
    iter_chunks,
    members,
    find_run_offsets,
)
from cartloom.llm.columns import document_key, unique_column_name, skew_join
from cartloom.operators.graph import connected_components
from cartloom.operators.joins import lookup
from cartloom.storage.scratch import materialize

FINGERPRINT_BITS = 64
# Fingerprints are split into the fewest bit blocks that keep a bucket of unrelated fingerprints below this size.
TYPICAL_BUCKET_SIZE = 256
# Rows of the Walsh-Hadamard matrix. Any two differ in half their bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(FINGERPRINT_BITS))
        for row in range(32)
    ],
    dtype=np.uint64,
)


def fingerprint(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a text's SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count each time, and a shorter text forms a single shingle. Null texts and texts with no
    words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield pa.array(
                    _compute_fingerprints(
                        Words.of(pc.ascii_lower(batch[chunk])), shingle_words, seed
                    )
                )

    return simhash(text)


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    labelled = _label_components(documents, shingle_words, max_distance)
    return labelled.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id (nulls last). All columns are preserved."""
    key = document_key()
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_key") == F.col("first.text_key")
    )
    key_counts = (
        _label_components(documents, shingle_words, max_distance)
        .groupBy(*key, is_canonical.alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    unique_rows = skew_join(documents, duplicate_keys.select(*key), key, "left_anti")
    tied_keys = duplicate_keys.filter("is_first").select(*key)
    if tied_keys.isEmpty():
        return unique_rows
    dedup_col = unique_column_name(documents, "same")
    tied_rows = skew_join(documents, tied_keys, key, "left_semi").withColumn(
        dedup_col, F.struct(*key.values())
    )
    return unique_rows.union(tied_rows.dropDuplicates([dedup_col]).drop(dedup_col))


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Build ``left``, ``right`` edges with the same connectivity as all distinct pairs within ``max_distance``.

    Buckets larger than ``tile_size`` are split into slices of that size. Each pair of slices forms a
    tile that can be processed independently, so no candidate pair is dropped.
    """
    masks = _bucket_masks(fingerprints.count(), max_distance)
    fingerprint_col = F.col("fingerprint")
    buckets = F.transform(
        F.lit(masks).cast("array<bigint>"),
        lambda mask: F.xxhash64(mask, fingerprint_col.bitwiseAND(mask)),
    )
    bucketed = fingerprints.select(fingerprint_col, F.explode(buckets).alias("bucket"))
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("slices")
    )
    skewed_buckets = materialize(slice_counts.filter("slices > 1"))

    n_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64(fingerprint_col), n_slices)
    other_slice_id = F.col("other")
    tiled = lookup(bucketed, skewed_buckets, "bucket").withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    tiled = tiled.select(
        F.xxhash64(
            "bucket",
            F.least(slice_id, other_slice_id),
            F.greatest(slice_id, other_slice_id),
        ).alias("tile"),
        fingerprint_col,
    )

    def build_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, values in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_find_spanning_edges(tiles, values, max_distance)),
                ["left", "right"],
            )

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_tile_edges, "left bigint, right bigint")
    )


def _label_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and ``fingerprint``, with the key of its component's canonical row in ``first``."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {FINGERPRINT_BITS - 1}."
        )
    key_cols = [expr.alias(name) for name, expr in document_key().items()]
    fingerprinted = materialize(
        documents.select(
            *key_cols, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_key")
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        materialize(build_similarity_edges(nodes.select("fingerprint"), max_distance))
    )
    node_components = materialize(
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint", "left")
    )
    canonical_keys = (
        node_components.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("first_linked"))
    )
    labels = lookup(node_components, canonical_keys, "component").withColumn(
        "first", F.coalesce("first_linked", "first")
    )
    return lookup(fingerprinted, labels.select("fingerprint", "first"), "fingerprint")


def _compute_fingerprints(words: Words, shingle_words: int, seed: int) -> np.ndarray:
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx, position = members(n_shingles)
    first_word = words.bounds[text_idx] + position
    starts = words.starts[first_word]
    ends = (
        words.starts[np.minimum(first_word + shingle_words, words.bounds[text_idx + 1])]
        - 1
    )
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(data[start:end], seed)
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )
    bit_counts = np.hstack(
        [
            count_set_bits(byte, text_idx, len(n_words))
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    target_bits = math.log2(max(count / TYPICAL_BUCKET_SIZE, 2))
    n_blocks = min(
        FINGERPRINT_BITS,
        max(
            max_distance + 1,
            math.ceil(
                max_distance * FINGERPRINT_BITS / (FINGERPRINT_BITS - target_bits)
            ),
        ),
    )
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = map(sum, itertools.combinations(block_masks, n_blocks - max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch input sorted by tile so that no tile crosses a batch boundary."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield tiles[:last_tile_start], fingerprints[:last_tile_start]
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield tiles, fingerprints


def _find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one in its connected component within these tiles."""
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(nodes))
    for left, right in _iter_close_pairs(
        tiles, fingerprints.view(np.uint64), max_distance
    ):
        _union_sets(parent, node_idx[left], node_idx[right])
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _iter_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``max_distance``, one diagonal of the comparison matrix at a time.

    Each tile is sorted by distance to the first pivot, so a row's scan stops once that difference
    alone exceeds ``max_distance``.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((pivot_distances[:, 0], tiles))
    pivot_distances = pivot_distances[order]
    fingerprints = fingerprints[order]
    tile_idx, _ = members(np.diff(find_run_offsets(tiles[order])))
    sort_key = tile_idx * 2 * FINGERPRINT_BITS + pivot_distances[:, 0]
    stop = np.searchsorted(sort_key, sort_key + max_distance, side="right")
    rows = np.arange(len(fingerprints))
    for offset in itertools.count(1):
        rows = rows[rows + offset < stop[rows]]
        if not len(rows):
            return
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield order[matches], order[matches + offset]


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``parent`` maps every node to its set's smallest member."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent[:] = grandparent
