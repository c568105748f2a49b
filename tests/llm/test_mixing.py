"""Tests for source mixing: word targets, min-cost flow allocation and seeded sampling."""

import re
from collections import Counter
from itertools import cycle, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import create_docs_df, edge_case_rows, count_rows
from tillcast.llm import mixing, queries
from tillcast.llm.kernels.selection import fill_word_budget
from tillcast.llm.mixing import MixConfig, mix_sources
from tillcast.llm.quotas import solve_min_cost_flow


def count_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def expected_capped_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def test_report_meets_source_targets(spark, chain, documents):
    sizes, sampled_words = Counter(), Counter()
    for row in documents:
        sizes[row["source"]] += count_words(row["text"])
    targets = expected_capped_targets(sizes)
    report_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, chain).collect()
    }
    assert len(report_by_id) == len(documents)
    for row in documents:
        actual = report_by_id[row["doc_id"]]
        assert (actual.size, actual.source_size) == (
            count_words(row["text"]),
            sizes[row["source"]],
        )
        assert actual.target == pytest.approx(targets[row["source"]])
        assert actual.taken in (0, actual.size, 2 * actual.size)
        sampled_words[row["source"]] += actual.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=1)


def test_handles_edge_case_rows(spark, without_broadcasts):
    docs = create_docs_df(spark, edge_case_rows())
    sizes = Counter()
    for _, text, _, source in edge_case_rows():
        sizes[source] += count_words(text)
    mix = mix_sources(docs, queries.TRAINING_MIX)
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        expected_capped_targets(sizes)
    )
    selection = mix.selection.collect()
    assert count_rows(mix.selection, "doc_id", "size") == Counter(
        (row[0], count_words(row[1])) for row in edge_case_rows()
    )
    assert mix.documents.columns == docs.columns
    assert count_rows(mix.documents, "doc_id") == Counter(
        (row.doc_id,) for row in selection for _ in range(row.copies)
    )


def test_handles_empty_input(spark):
    mix = mix_sources(create_docs_df(spark, []))
    assert [
        df.count() for df in (mix.sources, mix.flows, mix.selection, mix.documents)
    ] == [0] * 4


def test_multi_source_documents_are_allocated_to_minimize_repeats(spark):
    rows = [
        (doc_id, "w " * 10, [["a"], ["b", "a"], ["b"]][doc_id % 3])
        for doc_id in range(30)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, topics array<string>")
    mix = mix_sources(docs, MixConfig({"a": 1, "b": 2}), "topics")
    assert count_rows(mix.flows) == {
        ('["a"]', "a", 100): 1,
        ('["a","b"]', "b", 100): 1,
        ('["b"]', "b", 100): 1,
    }
    assert count_rows(mix.selection, "copies") == {(1,): 30}
    with pytest.raises(ValueError, match="combinations"):
        mix_sources(docs, MixConfig(max_patterns=2), "topics")


def test_selection_across_buckets_depends_only_on_seed(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LOT_ROWS", 50)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 9) + 1) AS text", "'web' AS source"
    )
    baseline, repartitioned, reseeded = (
        mix_sources(df, MixConfig(budget=1.3, seed=seed)).selection
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert (
        count_rows(baseline, "doc_id", "copies")
        == count_rows(repartitioned, "doc_id", "copies")
        != count_rows(reseeded, "doc_id", "copies")
    )
    assert abs(baseline.agg(F.sum("taken") - 1.3 * F.sum("size")).first()[0]) <= 5
    assert set(count_rows(baseline, "copies")) == {(1,), (2,)}


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=3),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_min_cost_max_flow_matches_brute_force(word_counts, demands):
    supply = dict(zip([("a", "b"), ("b", "c"), ("a",)], word_counts))
    quotas = dict(zip("abc", demands))

    def score_flows(flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in flows.items():
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[key] > 2 * supply[key] for key in supply) or any(
            inflow[key] > quotas[key] for key in quotas
        ):
            return -1, 0
        return outflow.total(), -sum(
            outflow[key] + 2 * max(outflow[key] - supply[key], 0) for key in supply
        )

    arcs = [(pattern, source) for pattern in supply for source in pattern]
    best_score = max(
        score_flows(dict(zip(arcs, amounts)))
        for amounts in product(range(5), repeat=len(arcs))
    )
    assert score_flows(solve_min_cost_flow(supply, quotas, 2)) == best_score


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=8), st.integers(0, 10**6))
def test_last_epoch_selects_subset_closest_to_word_budget(sizes, budget):
    budget %= sum(sizes)
    rows = [
        {"pattern": "", "room": budget, "draw": draw, "size": size}
        for draw, size in enumerate(sizes)
    ]
    sampled_words = sum(
        sizes[draw]
        for draw in fill_word_budget(pa.Table.from_pylist(rows))["extra"][0].as_py()
    )
    assert abs(sampled_words - budget) == min(
        abs(sum(subset) - budget) for subset in product(*[(0, size) for size in sizes])
    )
