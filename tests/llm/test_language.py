import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.llm import language, queries
from cartloom.llm.columns import expand_struct
from tests.llm.made_up import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import make_df


def train_model(spark, rows, **options):
    return language.train_language_model(
        make_df(spark, "lang string, text string", rows).coalesce(2), **options
    )


def predict_languages(spark, model, texts):
    return list(
        map(
            tuple,
            make_documents_df(spark, texts)
            .coalesce(1)
            .select(expand_struct(model.identify("text")))
            .collect(),
        )
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def generate_ideographs(seed, length):
    """Generate synthetic CJK text from an alphabet large enough that n-grams rarely repeat."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x4E00 + 3000), k=length))
    )


def test_held_out_documents_are_classified_accurately(spark, sample_corpus):
    labels = dict(read_table_rows(sample_corpus, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_corpus).collect()
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = ["fi" if is_held_out(doc_id) else "en" for doc_id in range(20)]
    rows = [
        (doc_id, generate_text(doc_id, 50, lang), lang, "", 0)
        for doc_id, lang in enumerate(labels)
    ]
    result = queries.document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert {row["lang_pred"] for row in result.collect()} == {"en"}


def test_only_texts_without_letters_are_undetermined(spark, any_corpus):
    rows = queries.document_languages(spark, any_corpus).collect()
    texts = read_table_rows(any_corpus, "documents", "text")
    assert [row["lang_pred"] == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for (text,) in texts
    ]
    assert all(row["score"] == 0 for row in rows if row["lang_pred"] == "und")


def test_prediction_uses_full_text_and_ignores_case_and_adjacent_rows(spark):
    model = train_model(
        spark, [(lang, generate_text(1, 3000, lang)) for lang in SYLLABLES]
    )
    short = generate_text(2, 6, "ru")
    mixed = f"{generate_text(3, 2000, 'en')} {generate_text(4, 3000, 'fi')}"
    predictions = predict_languages(
        spark, model, [short, mixed, "", short.upper().replace(" ", ",  1 ")]
    )
    assert [lang for lang, _ in predictions] == ["ru", "fi", "und", "ru"]
    assert predictions[0] == predictions[3] and 0.5 < predictions[1][1] < 0.75


def test_scores_are_corrected_for_bloom_filter_false_positives(spark):
    model = train_model(
        spark, [("en", generate_text(1, 5000)), ("ru", "пост " * 9)], cell_bits=12
    )
    assert model.false_positive_rates[0] > 0.4
    ((lang, score),) = predict_languages(
        spark, model, [f"{generate_text(2, 700, 'fi')} {'пост ' * 300}"]
    )
    assert lang == "ru" and 0.15 < score < 0.4


@pytest.mark.parametrize("n_texts", [20, 400])
def test_large_alphabet_is_fully_learned_regardless_of_corpus_size(spark, n_texts):
    texts = [generate_ideographs(seed, 1000) for seed in range(n_texts)]
    model = train_model(
        spark, [("en", generate_text(1, 3000)), *(("zh", text) for text in texts)]
    )
    assert (
        predict_languages(spark, model, texts) == [("zh", pytest.approx(1))] * n_texts
    )
    assert model.false_positive_rates.max() < 0.05


@pytest.mark.parametrize("copies", [30, 3000])
def test_duplicate_texts_do_not_change_model(spark, copies):
    # The advertisement is synthetic test data.
    rows = [
        ("en", "buy now " * 100),
        *((lang, generate_text(1, 3000, lang)) for lang in SYLLABLES),
        ("sco", generate_text(2, 3000)),
    ]
    baseline = train_model(spark, rows)
    with_duplicates = train_model(spark, rows + rows[:1] * copies)
    assert with_duplicates.languages == baseline.languages and np.array_equal(
        with_duplicates.masks, baseline.masks
    )


def test_supports_more_than_eight_languages_and_breaks_ties(spark):
    texts = {
        f"l{n:02}": " ".join(chr(0x4E00 + 9 * n + k) * 3 for k in range(9))
        for n in range(19)
    }
    model = train_model(
        spark, [*texts.items(), ("twin", f"{texts['l00']} {texts['l00']}")]
    )
    assert [lang for lang, _ in predict_languages(spark, model, texts.values())] == [
        "twin",
        *list(texts)[1:],
    ]


def test_language_is_undetermined_without_usable_training_data(spark):
    model = train_model(spark, [(None, "some text"), ("en", None), ("en", "123")])
    assert predict_languages(spark, model, ["some text"]) == [("und", 0.0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_model(
            spark, [(str(n), "text") for n in range(language.MAX_LANGUAGES + 1)]
        )


def test_filter_keeps_requested_languages_and_fills_missing_labels(odd_documents):
    filtered_df = language.filter_by_language(
        odd_documents, language.train_language_model(odd_documents), languages=["fi"]
    )
    assert filtered_df.columns == odd_documents.columns
    assert dict(filtered_df.select("doc_id", "lang").collect()) == dict.fromkeys(
        [-5, *range(25, 31)], "fi"
    )
    assert filtered_df.filter(F.col("score") != "extra").isEmpty()
