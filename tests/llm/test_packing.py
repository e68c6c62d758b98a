import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartloom.llm import corpus, packing, queries
from cartloom.llm.tokenizer import CachedTokenizer
from tests.llm.made_up import (
    make_documents_df,
    edge_case_tables,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(corpus.resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )


@pytest.fixture(scope="module")
def tokenizer():
    return CachedTokenizer(corpus.resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def reference_token_ids(reference_tokenizer, text):
    return [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and non-empty, and return the sorted sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return sorted(lengths.values())


def make_piece(doc_id, size):
    return packing.Piece(doc_id, size, 0, np.arange(size, dtype="<u4"))


def window_contents(windows):
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def test_pieces_cover_reference_token_ids_with_bounded_padding(
    spark, sample_corpus, library
):
    ids_by_doc = {
        doc_id: reference_token_ids(library, text)
        for doc_id, text in read_table_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    }
    pieces = queries.packed_pieces(spark, sample_corpus).orderBy("start").collect()
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (token_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert all(2048 - 16 <= length <= 2048 for length in sequence_lengths(pieces)[1:])


def test_edge_case_tokens_are_packed_exactly_once_across_partitions(
    odd_documents, tokenizer, library
):
    limits = {"length": 256, "open_windows": 3, "max_padding": 4}
    pieces = packing.pack_documents(
        odd_documents.repartition(5), tokenizer, 1, **limits
    ).collect()
    actual = [
        (row.doc_id, *indexed_token)
        for row in pieces
        for indexed_token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    ]
    expected = [
        (row.doc_id, *indexed_token)
        for row in odd_documents.collect()
        for indexed_token in enumerate(reference_token_ids(library, row.text))
    ]
    assert Counter(actual) == Counter(expected)
    assert all(252 <= length <= 256 for length in sequence_lengths(pieces)[1:])


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert queries.packed_pieces(spark, empty_corpus).collect() == []


def test_packer_uses_best_fit_window_and_evicts_fullest():
    packer = packing.BestFitPacker(length=10, capacity=2, max_padding=10)
    closed_windows = [
        window
        for doc_id, size in enumerate([5, 7, 2, 6])
        for window in packer.place(make_piece(doc_id, size))
    ]
    assert window_contents(closed_windows) == [[(1, 7), (2, 2)]]
    assert window_contents(packer.open) == [[(3, 6)], [(0, 5)]]
    assert window_contents(packing.merge_leftovers(packer.open, 10, max_padding=1)) == [
        [(3, 6), (0, 4)],
        [(0, 1)],
    ]


def test_open_windows_are_bounded_and_documents_are_not_split_when_padding_is_allowed():
    rng = random.Random(1)
    packer = packing.BestFitPacker(length=100, capacity=8, max_padding=100)
    for doc_id in range(500):
        for window in packer.place(make_piece(doc_id, rng.randint(1, 100))):
            assert all(len(piece.ids) == piece.doc_tokens for piece in window.pieces)
        assert len(packer.open) <= 8


@pytest.mark.parametrize(("count", "ids"), [(4, [1] * 4), (5, [1] * 5 + [7] * 11)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer, count, ids
):
    pieces = packing.pack_documents(
        make_documents_df(spark, [None] * count).coalesce(2),
        tokenizer,
        end_id=1,
        length=16,
        max_padding=0,
    )
    (sequence,) = packing.assemble_sequences(pieces, pad_id=7, length=16).collect()
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == ids
    assert sorted(sequence["doc_ids"]) == sequence["offsets"] == list(range(count))


def test_non_byte_level_tokenizer_falls_back_to_full_text_encoding():
    path = corpus.resolve_tokenizer_path("word_bpe_49k.json")
    texts = [
        generate_text(1, 40),
        *(row[1] for row in edge_case_tables()["documents"][:9]),
    ]
    ids, bounds = CachedTokenizer(path).for_task()(pa.array(texts))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in itertools.pairwise(bounds)] == [
        encoding.ids for encoding in expected
    ]
