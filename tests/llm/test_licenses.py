"""Tests for the filtered license join against a brute-force comparison of all block-template pairs."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.samples import create_docs_df, edge_case_rows, random_text, count_rows
from tillcast.llm import queries
from tillcast.llm.license_texts import PHRASES, TEMPLATES
from tillcast.llm.licenses import scan_licenses


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(words, templates, threshold):
    stride = max(len(split_words(text)) for _, text in templates)
    bigram_sets = [set(pairwise(split_words(text))) for _, text in templates]
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
        for template_id, template_bigrams in enumerate(bigram_sets):
            if (
                containment := len(block_bigrams & template_bigrams)
                / len(template_bigrams)
            ) >= threshold:
                yield start, template_id, templates[template_id][0], containment


def expected_report_row(doc_id, text):
    words = split_words(text)
    phrase_hits = [
        (start, label)
        for label, phrase in PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in phrase_hits]
    phrase_labels = {label for _, label in phrase_hits}
    matches = list(brute_force_matches(words, TEMPLATES, 0.8))
    labels = [
        ",".join(sorted(names))
        for names in (phrase_labels, phrase_labels | {match[2] for match in matches})
    ]
    score = max([float(bool(phrase_hits)), *(match[3] for match in matches)])
    return (
        doc_id,
        len(words),
        len(phrase_hits),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_report_matches_brute_force(spark, chain, documents):
    expected = Counter(
        expected_report_row(row["doc_id"], row["text"]) for row in documents
    )
    assert count_rows(queries.license_report(spark, chain)) == expected


def test_edge_case_rows_and_phrases(spark, tmp_path):
    texts = [
        "CC-BY cc_by\nCC\n\nBy",
        "mit",
        "license",
        "submit license",
        "MİT license",
        "mit license",
        "cc cc by by",
    ]
    rows = (
        edge_case_rows()
        + list(enumerate(texts))
        + [(9, random_text(1, 20_000) + " GNU General Public License")]
    )
    create_docs_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    assert count_rows(queries.license_report(spark, tmp_path)) == Counter(
        expected_report_row(*row[:2]) for row in rows
    )


def test_detects_reworded_and_rewrapped_notice(spark):
    notice = """# Redistribution and use in source and binary forms, with or
        # without changes, are permitted provided that the following
        # conditions are met:"""
    actual = scan_licenses(
        create_docs_df(
            spark, [(1, f"{random_text(1, 500)}\n{notice}\n{random_text(2, 500)}")]
        )
    ).documents.first()
    assert actual.labels == ["bsd"] and not actual.places and 0.8 < actual.score < 1


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    templates = [
        (f"t{i}", " ".join(rng.choices("abcdefg", k=rng.randint(2, 11))))
        for i in range(25)
    ]
    rows = [
        (i, " ".join(rng.choices("aabbcdefgxy", k=rng.randint(0, 90))))
        for i in range(80)
    ]
    expected = [
        (row[0], *match)
        for row in rows
        for match in brute_force_matches(split_words(row[1]), templates, threshold)
    ]
    assert expected and count_rows(
        scan_licenses(create_docs_df(spark, rows), templates, [], threshold).matches
    ) == Counter(expected)


def test_empty_input(spark):
    assert scan_licenses(create_docs_df(spark, [])).documents.count() == 0
