import random

import pytest

from cartloom.llm import queries, substrings
from tests.llm.made_up import (
    run_reference_query,
    make_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows


def reference_remainders(texts, window):
    seen, remainders = set(), []
    for words in map(words_of, texts):
        phrases = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, phrase in enumerate(phrases)
            if phrase in seen
            for offset in range(window)
        }
        remainders.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen.update(phrases)
    return remainders


def run_substring_dedup(spark, texts, **options):
    return (
        substrings.deduplicate_substrings(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .select("dedup.*")
        .collect()
    )


def make_overlapping_texts(seed):
    """Generate texts from a small vocabulary so phrases repeat and overlap. A third of the texts share a passage."""
    rng = random.Random(seed)
    texts = [
        " ".join(rng.choices("a b c d ab é".split(), k=rng.randint(0, 40)))
        for _ in range(90)
    ]
    return [
        f"{text} {generate_text('shared', 30)} x{n}" if n % 3 == 1 else text
        for n, text in enumerate(texts)
    ]


def test_substring_deduplication_matches_reference_sql(spark, any_corpus):
    actual = queries.words_without_repeats(spark, any_corpus)
    expected = run_reference_query(any_corpus, "words_without_repeats")
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("window", [1, 4])
def test_matches_reference_with_multiple_shards_lanes_and_automata(
    spark, many_tasks, monkeypatch, window
):
    monkeypatch.setattr(substrings, "PHRASES_PER_AUTOMATON", 7)
    monkeypatch.setattr(substrings, "PHRASES_PER_STRETCH", 11)
    monkeypatch.setattr(substrings, "MERGED_LANES", 3)
    texts = make_overlapping_texts(window)
    rows = run_substring_dedup(spark, texts, window=window, block_bytes=700)
    assert [words_of(row["text"]) for row in rows] == reference_remainders(
        texts, window
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "scrambled", lambda hashes: hashes % 23)
    texts = make_overlapping_texts(0)
    rows = run_substring_dedup(spark, texts, window=5, block_bytes=2000)
    assert [words_of(row["text"]) for row in rows] == reference_remainders(texts, 5)


def test_preserves_whitespace_and_matches_against_original_text(spark):
    texts = [
        "a b c d  a b c",
        " x\ta  b\nc d y\n",
        "d y z",
        "c d y z q b c d\n",
        None,
        "a b",
    ]
    assert [
        (row.text, row.n_words, list(map(tuple, row.removed)))
        for row in run_substring_dedup(spark, texts, window=3)
    ] == [
        ("a b c d  a b c", 7, []),
        (" x\ty\n", 6, [(1, 5)]),
        ("d y z", 3, []),
        ("q ", 8, [(0, 4), (5, 8)]),
        (None, 0, []),
        ("a b", 2, []),
    ]
