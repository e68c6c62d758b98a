import itertools
import random

import numpy as np
import pytest
import xxhash

from cartloom.llm import queries, simhash
from tests.llm.made_up import read_table_rows, words_of
from tests.support import assert_same_rows, make_df


def reference_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def group_connected_nodes(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def reference_components(corpus_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    fingerprints = [fp for _, fp in rows]
    components = group_connected_nodes(fingerprints, close_pairs(fingerprints, 4))
    rows_with_id = [(doc_id, fp) for doc_id, fp in rows if doc_id is not None]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in rows
    ]


def make_fingerprint_chains(count, seed):
    """Generate chains of similar fingerprints by repeatedly flipping a few bits of an earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


def test_components_match_brute_force(spark, any_corpus):
    assert_same_rows(
        queries.near_duplicate_components(spark, any_corpus),
        reference_components(any_corpus),
    )


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 2048), (4, 7), (2, 5), (0, 5)])
def test_similarity_edges_match_brute_force_components_across_tile_sizes(
    spark, many_tasks, distance, tile_size
):
    fingerprints = make_fingerprint_chains(500, seed=distance)
    edges_df = simhash.build_similarity_edges(
        make_df(spark, "fingerprint bigint", [(fp,) for fp in fingerprints]),
        distance,
        tile_size,
    )
    assert group_connected_nodes(
        fingerprints, edges_df.collect()
    ) == group_connected_nodes(fingerprints, close_pairs(fingerprints, distance))


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_bucket_masks_bound_bucket_size_without_false_negatives(count):
    masks = [mask % (1 << 64) for mask in simhash._bucket_masks(count, 4)]
    rng = random.Random(count)
    assert (
        count / 2 ** min(mask.bit_count() for mask in masks)
        <= 2 * simhash.TYPICAL_BUCKET_SIZE
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_dense_cluster_yields_only_spanning_edges():
    fingerprints = np.array(
        [1 << a | 1 << b for a, b in itertools.combinations(range(40), 2)]
    )
    left, right = simhash._find_spanning_edges(
        np.zeros(len(fingerprints), np.int64), fingerprints, 4
    )
    assert len(left) == len(fingerprints) - 1 and set(right) == {3}


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(
    odd_documents, odd_corpus
):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    representatives = {
        row for row in reference_components(odd_corpus) if row[0] == row[2]
    }
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id, _, _ in representatives],
    )
