import base64
import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from cartloom.llm import corpus, queries
from cartloom.llm.batches import Texts
from cartloom.llm.bpe import BytePairCodec
from cartloom.llm.columns import expand_struct
from cartloom.llm.pretokenize import PreTokenizer, SliceCache
from tests.llm.made_up import make_documents_df, generate_text, read_table_rows
from tests.support import assert_same_rows, make_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        corpus.resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines(),
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(
        corpus.resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)
    )


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


def encode_texts(splitter, cache, texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    ids, bounds = cache.ids(batch, splitter.slice_starts(batch))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(bounds)]


def test_token_ids_and_decoded_bytes_match_tiktoken(spark, any_corpus, library):
    expected = []
    for doc_id, text in read_table_rows(any_corpus, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, any_corpus), expected)


def test_pretokenizer_matches_regex_on_all_short_texts(splitter):
    texts = [
        "".join(text)
        for size in range(7)
        for text in itertools.product("'sl1. \n", repeat=size)
    ]
    batch = Texts.of(pa.array(texts))
    slices = Texts(
        batch.data, np.append(splitter.slice_starts(batch), len(batch.data))
    ).to_arrow()
    assert slices.cast(pa.string()).to_pylist() == [
        match for text in texts for match in regex.findall(PATTERN, text)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text() | strategies.text("'revlsdtm  \n\x1c\x85é٣")))
def test_encoding_matches_tiktoken_on_arbitrary_texts(splitter, codec, library, texts):
    assert encode_texts(splitter, SliceCache(codec.merge_slices), texts) == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_short_and_long_slices_match_tiktoken_with_shuffled_ranks(splitter, seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token)
        for size in (2, 3, 4)
        for token in itertools.product(b"abc", repeat=size)
    ]
    ranks = BYTES | {
        token: rank for rank, token in enumerate(rng.sample(tokens, 70), start=256)
    }
    texts = ["".join(rng.choices("aabc", k=size)) for size in [*range(80), 2000]]
    cache = SliceCache(BytePairCodec(ranks).merge_slices)
    assert encode_texts(splitter, cache, texts) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_cache_merges_each_slice_once_and_eviction_preserves_results(splitter, codec):
    cache_misses, texts = [], [generate_text(1, 300)]
    cache = SliceCache(
        lambda slices: cache_misses.extend(slices) or codec.merge_slices(slices)
    )
    small_cache = SliceCache(codec.merge_slices, max_bytes=10)
    for _ in range(2):
        assert encode_texts(splitter, cache, texts) == encode_texts(
            splitter, small_cache, texts
        )
    assert len(cache_misses) == len(set(cache_misses))


def test_offsets_map_token_span_to_source_bytes(spark, codec):
    text = "Grüße, 世界! It's 😀"
    tokens = make_documents_df(spark, [text]).select(
        expand_struct(codec.encode("text"))
    )
    offsets, decoded_span = tokens.select(
        "offsets", codec.decode(F.slice("ids", 2, 4), F.slice("offsets", 2, 4))
    ).first()
    assert offsets[0] == 0 and decoded_span == text.encode()[offsets[1] : offsets[5]]


def test_decode_returns_null_for_invalid_input(spark):
    codec = BytePairCodec(BYTES | {b"ab": 256})
    rows = [([256, 99], [0, 2]), ([256, 99], [0, 1]), ([99], []), ([], [])]
    rows += [(None, None), ([97, None], [0, 1]), ([999], [0])]
    tokens = make_df(spark, "ids array<int>, offsets array<int>", rows).coalesce(1)
    decoded = [
        tuple(row)
        for row in tokens.select(
            codec.decode("ids"), codec.decode("ids", "offsets")
        ).collect()
    ]
    assert decoded == [
        (b"abc", b"abc"),
        (b"abc", None),
        (b"c", None),
        (b"", b""),
        *[(None, None)] * 3,
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codec, library):
    text = F.unhex(F.lit("61ff62")).cast("string")
    assert spark.range(1).select(codec.encode(text)["ids"]).first()[
        0
    ] == library.encode_ordinary("a�b")
