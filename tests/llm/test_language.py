"""Tests for language identification: held-out accuracy and rejection rules."""

import zlib

import numpy as np
import pytest

from tests.llm.samples import create_docs_df, edge_case_rows, random_text, count_rows
from tillcast.llm import corpus, queries
from tillcast.llm.kernels import ngrams
from tillcast.llm.language import LanguageIdConfig, fit_language_id_model


def test_held_out_accuracy(spark, chain, documents):
    predictions = {
        row.doc_id: row for row in queries.language_predictions(spark, chain).collect()
    }
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert len(predictions) == len(documents)
    assert {row.doc_id for row in predictions.values() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.96
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert sum(row.rejected for row in predictions.values()) <= 10


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, random_text(i, 40, ["abc", "xyz"][i % 2]), ["aa", "xx"][i % 2])
        for i in range(40)
    ]
    results = []
    for label in ("leaked", None):
        relabelled = [
            (*row[:2], row[2] if zlib.crc32(str(row[0]).encode()) % 5 else label)
            for row in rows
        ]
        create_docs_df(spark, relabelled).write.parquet(
            str(tmp_path / str(label) / "documents")
        )
        results.append(
            count_rows(queries.language_predictions(spark, tmp_path / str(label)))
        )
    assert results[0] == results[1]


def test_unknown_scripts_and_noise_are_rejected(spark, small_chain):
    model = fit_language_id_model(corpus.read_table(spark, small_chain))
    unknown_lang_rows = [
        (0, random_text(0, 200, "абвгдежзиклмно")),
        (1, "日本語の文章です。" * 30),
        (2, random_text(1, 200, "qxzjkvw")),
    ]
    for row in model.predict(create_docs_df(spark, unknown_lang_rows)).collect():
        assert row.rejected and row.lang_pred in ("de", "en", "es", "fr")


def test_multi_script_language_gets_one_centroid_per_script(spark):
    rows = [
        (i, random_text(i, 80, ["abc", "где"][i % 10 == 0]), "two") for i in range(60)
    ]
    model = fit_language_id_model(
        create_docs_df(spark, rows), LanguageIdConfig(sample_rows=50)
    )
    assert (
        model.predict(create_docs_df(spark, [(0, random_text(99, 80, "где"))]))
        .first()
        .score
        > 0.9
    )


def test_edge_case_rows(spark):
    docs = create_docs_df(spark, edge_case_rows())
    model = fit_language_id_model(docs)
    actual = count_rows(model.predict(docs), "doc_id", "lang_pred", "rejected")
    expected_rejected = {
        (doc_id, "und", True): 1 for doc_id in (-1, -2, -3, None, 2**63 - 1)
    }
    expected_english = {
        (None, "en", False): 1,
        (-4, "en", False): 1,
        (-5, "en", False): 3,
        (-6, "en", False): 1,
    }
    assert actual == expected_rejected | expected_english | {(-7, "de", False): 1}
    assert model.accepted(docs).columns == docs.columns
    assert model.accepted(docs).count() == 7
    with pytest.raises(ValueError, match="2 languages"):
        fit_language_id_model(docs, LanguageIdConfig(max_languages=1))


def test_empty_training_set(spark):
    model = fit_language_id_model(create_docs_df(spark, []))
    assert model.predict(create_docs_df(spark, [])).count() == 0
    actual = count_rows(model.predict(create_docs_df(spark, [(1, "words"), (2, "42")])))
    assert actual == {(1, "und", 0.0, False): 1, (2, "und", 0.0, True): 1}


@pytest.mark.parametrize("chunk", [1, 2, 7, 20])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, chunk):
    text = "..Größe  und 12 Maße, a b\nzwölf-Äpfel!?x"
    expected = ngrams.ngram_counts(text)
    monkeypatch.setattr(ngrams, "CHUNK", chunk)
    np.testing.assert_array_equal(ngrams.ngram_counts(text), expected)
