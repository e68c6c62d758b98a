import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartloom.llm import corpus, queries
from cartloom.storage.scratch import materialize
from tests.llm.made_up import generate_text, write_corpus


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 1500, "en" if doc_id % 2 else "fi")
        for doc_id in range(12)
    }
    passage = generate_text("passage", 60)
    clean_texts[3] += f"\n{passage}"
    dirty_texts = {
        20: "0123 4567 " * 30,
        21: "ελληνικό κείμενο " * 30,
        22: generate_text(22, 10),
        23: f"{generate_text(23, 12)} " * 9,
        24: generate_text(24, 400).replace(" ", " | "),
        25: clean_texts[1],
        26: clean_texts[5].capitalize() + " th",
        27: f"{generate_text(27, 200)}\n{passage}\n{generate_text(28, 200)}",
        28: passage,
    }
    rows = [
        (doc_id, text, "en" if doc_id % 2 else "fi", "web", len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, text, None, "web", len(text)) for doc_id, text in dirty_texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=[(doc_id, 1, 0) for doc_id in range(8)]
    )

    docs, dropped_ids = corpus.table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            {row["doc_id"] for row in input_df.collect()}
            - {row["doc_id"] for row in docs.collect()}
        )
    assert dropped_ids == [{20, 21}, {22, 23, 24}, {25, 26}, {28}]

    expected = clean_texts | {27: f"{generate_text(27, 200)}\n{generate_text(28, 200)}"}
    assert {row["doc_id"]: row["n_chars"] for row in docs.collect()} == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    reference_tokenizer = Tokenizer.from_file(
        str(corpus.resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    ids_by_doc = {}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
        .orderBy("start")
        .collect()
    ):
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    assert {
        doc_id: reference_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, odd_corpus, odd_documents, stage
):
    result = stage(spark, odd_documents, odd_corpus)
    rows = result.collect()
    assert result.dtypes == odd_documents.dtypes
    assert {value for row in rows for value in row[5:]} == {"extra"}
    assert {row["doc_id"] for row in rows} >= set(range(25, 37))


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
