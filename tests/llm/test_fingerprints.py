"""Tests that fingerprints give unbiased estimates of Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import create_docs_df, edge_case_rows, random_text
from tillcast.llm.fingerprints import Fingerprinter, fingerprint_documents, to_hex


def estimate_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(col("a")), fingerprinter.fingerprint(col("b"))
    )
    return np.array([row[0] for row in pairs_df.select(similarity).collect()])


def make_overlapping_texts(seed, num_shared, num_unique):
    """Return two texts with ``num_shared`` shingles in common and ``num_unique`` unique shingles each."""
    words = random_text(seed, num_shared + 2 * num_unique + 4).split()
    return " ".join(words[: -num_unique or None]), " ".join(words[num_unique:])


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_estimates_are_unbiased_for_long_and_densified_texts(spark, bits):
    overlaps = [(800, 100), (300, 300), (40, 5), (2, 2)]
    pairs = [
        make_overlapping_texts(seed, *overlap)
        for overlap in overlaps
        for seed in range(60)
    ]
    estimates = estimate_similarities(spark, pairs, Fingerprinter(bits=bits)).reshape(
        len(overlaps), -1
    )
    assert estimates.mean(axis=1) == pytest.approx([0.8, 1 / 3, 0.8, 1 / 3], abs=0.025)
    assert estimates.std(axis=1).max() < (0.08 if bits == 1 else 0.05)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    estimates = estimate_similarities(
        spark, [(f"word{i}", f"other{i}") for i in range(100)]
    )
    assert 0 <= estimates.min() and estimates.max() < 0.08


def test_ignores_case_and_whitespace(spark):
    pairs = [
        (None, ""),
        ("", " \n"),
        ("Ab  É\tc", "ab é c "),
        (random_text(1, 30_000), random_text(1, 30_000).upper()),
    ]
    assert estimate_similarities(spark, pairs).tolist() == [1.0] * 4


def test_long_text_is_not_truncated(spark):
    assert estimate_similarities(
        spark, [(random_text(1, 20_000), random_text(1, 40_000))]
    )[0] == pytest.approx(0.5, abs=0.12)


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark, tmp_path):
    create_docs_df(spark, edge_case_rows()).write.parquet(str(tmp_path / "documents"))
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    digests = [
        row[0] for row in fingerprints_df.select(to_hex(col("fingerprint"))).collect()
    ]
    assert (
        len(digests) == len(edge_case_rows())
        and len(set(digests)) == 7
        and set(map(len, digests)) == {256}
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(create_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Fingerprinter(**settings)
