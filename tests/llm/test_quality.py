import math
import re
from collections import Counter

import pytest

from cartloom.llm import corpus, queries
from cartloom.llm.columns import expand_struct
from cartloom.llm.quality import QualityModel, QualityRules
from tests.llm.made_up import (
    make_documents_df,
    generate_text,
    read_table_rows,
    words_of,
)
from tests.support import assert_same_rows, executed_plan, make_df


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    shingles = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(shingles)
    repeated_positions = {
        start + offset
        for start, shingle in enumerate(shingles)
        if counts[shingle] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def ngrams(text):
    words = words_of(text)
    return [*re.findall("[^a-z ]+", text), *zip(words), *zip(words, [*words[1:], ""])]


def assess_texts(spark, texts, trusted_ids, rules=QualityRules(), **options):
    docs = make_documents_df(spark, texts)
    model = QualityModel.fit(
        docs,
        make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in trusted_ids]),
        **options,
    )
    return (
        docs.select("doc_id", expand_struct(model.assess("text", rules)))
        .orderBy("doc_id")
        .collect()
    )


def test_metrics_match_reference_implementation(spark, any_corpus):
    result = queries.document_quality(spark, any_corpus).collect()
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in read_table_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:7] for row in result], expected)
    assert all(
        row["kept"]
        is (not row["base_failed"] and row["log_ratio"] >= QualityRules.min_log_ratio)
        for row in result
    )


def test_filter_predicate_matches_full_assessment(spark, any_corpus):
    docs = corpus.table(spark, any_corpus, "documents")
    model = QualityModel.fit(docs, corpus.read_trusted_ids(spark, any_corpus))
    assert docs.filter(
        ~model.keeps("text").eqNullSafe(model.assess("text")["kept"])
    ).isEmpty()


def test_classifies_quality_accurately_without_python_udfs_or_shuffles(
    spark, sample_corpus
):
    result = queries.document_quality(spark, sample_corpus)
    assert not any(
        name in executed_plan(result) for name in ("Python", "Arrow", "Exchange")
    )
    predictions = dict(result.select("doc_id", "kept").collect())
    labels = read_table_rows(sample_corpus, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, predictions[doc_id]) for doc_id, quality in labels
    )
    assert confusion_matrix[1, True] > 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] > 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_log_ratio_matches_smoothed_multinomial_models(spark):
    texts = ["a b a b c", "a b $$ $$ $$", "c c", "b"]
    raw_counts = Counter(gram for text in texts for gram in ngrams(text))
    target_counts = Counter(ngrams(texts[0]))
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = [
        [
            math.log(
                (target_counts[gram] + 0.5) / (raw_counts[gram] * target_fraction + 0.5)
            )
            for gram in ngrams(text)
        ]
        for text in texts
    ]
    actual = [
        row["log_ratio"] for row in assess_texts(spark, texts, [0, 0], smoothing=0.5)
    ]
    assert actual == pytest.approx(
        [sum(doc_ratios) / len(doc_ratios) for doc_ratios in log_ratios], abs=1e-4
    )


def test_thresholds_are_inclusive_and_only_rules_apply_without_trusted_documents(spark):
    unique_words = [f"w{number}" for number in range(60)]
    repeated_words = list("abcdefghi")
    texts = [
        unique_words[:19],
        unique_words[:20],
        [*repeated_words, *unique_words[:42], *repeated_words],
        [*repeated_words, *unique_words[:41], *repeated_words],
    ]
    rows = assess_texts(
        spark, list(map(" ".join, texts)), [], QualityRules(min_log_ratio=0.0)
    )
    assert [(row["n_repeat_words"], row["log_ratio"], row["kept"]) for row in rows] == [
        (0, 0.0, False),
        (0, 0.0, True),
        (18, 0.0, True),
        (18, 0.0, False),
    ]


def test_keeps_unlabelled_prose_and_drops_out_of_distribution_text(spark):
    noisy_texts = [
        generate_text(seed, 200).replace(" ", " | ") for seed in range(40, 46)
    ]
    rows = assess_texts(
        spark,
        [generate_text(seed, 200) for seed in range(40)] + noisy_texts,
        range(30),
        max_trusted=15,
    )
    assert [row["kept"] for row in rows] == [True] * 40 + [False] * 6
