"""Test that sequence packing includes every token exactly once, with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import create_docs_df, edge_case_rows, count_rows
from tests.llm.test_tokens import encode_with_reference
from tillcast.llm import queries
from tillcast.llm.cutting_stock import (
    first_fit_decreasing,
    plan_bins,
    plan_layout,
    build_size_classes,
)
from tillcast.llm.packing import assemble_sequences, pack_chunks
from tillcast.llm.tokens import tokenize_and_chunk


def expected_pieces(rows, length):
    for row, ids in zip(rows, encode_with_reference([row[1] for row in rows])):
        ids = np.array([*ids, 2], "<u4")
        for start in range(0, len(ids), length):
            yield row[0], start, len(ids[start : start + length]), len(ids), ids[
                start : start + length
            ].tobytes()


def tokens_per_sequence(chunks):
    """Return each sequence's token count, asserting that its chunks are contiguous from offset 0."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def test_layout_is_complete_dense_and_deterministic(spark, chain, documents):
    layout = queries.packed_sequences(spark, chain).collect()
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in documents], 4096
    )
    actual = Counter(
        (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, chunk.ids_crc32)
        for chunk in layout
    )
    assert actual == Counter((*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected)
    assert (
        max(tokens_per_sequence(layout)) <= 4096
        and np.mean(tokens_per_sequence(layout)) > 0.99 * 4096
    )
    assert Counter(queries.packed_sequences(spark, chain).collect()) == Counter(layout)


@pytest.mark.parametrize("length, sizes", [(256, 512), (1000, 7)])
def test_sequences_preserve_token_ids_of_edge_case_rows(spark, length, sizes):
    rows = edge_case_rows() + [
        (doc_id, "a " * (length - 3 + doc_id)) for doc_id in range(5)
    ]
    packed = pack_chunks(
        tokenize_and_chunk(create_docs_df(spark, rows), length), length, sizes
    )
    assert count_rows(
        packed, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == Counter(expected_pieces(rows, length))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, length, pad_id=7).collect()
    }
    chunks = packed.collect()
    assert max(tokens_per_sequence(chunks)) <= length
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        assert chunk.offset in sequences[chunk.sequence_id].offsets
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            length - row.n_tokens
        )


@pytest.mark.parametrize("words", [[2048] * 40, [3000, 1500, 2500] * 20, [0] * 9000])
def test_padding_stays_low_for_hard_to_pack_lengths(spark, words):
    rows = [
        (doc_id, " ".join("abc"[i % 3] for i in range(doc_id, doc_id + count)))
        for doc_id, count in enumerate(words)
    ]
    layout = queries.packing_layout(create_docs_df(spark, rows)).collect()
    assert max(tokens_per_sequence(layout)) <= 4096 and sum(
        tokens_per_sequence(layout)
    ) >= 0.99 * 4096 * (len(tokens_per_sequence(layout)) - 1)
    ids_by_doc = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference([text for _, text in rows])
    ]
    packed_counts = Counter()
    for chunk in sorted(layout, key=lambda chunk: chunk.start):
        assert chunk.start == packed_counts[chunk.doc_id] and chunk.doc_tokens == len(
            ids_by_doc[chunk.doc_id]
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in enumerate(ids_by_doc)}


def test_splits_only_hard_to_pack_lengths():
    parts = plan_layout({3096: 500, 1000: 500, 3200: 500}, 4096, 512, 0.1).parts
    assert parts[1000] == [1000] and len(parts[3200]) > 1
    assert plan_layout({3096: 500, 1000: 500}, 4096, 512, 0.01).parts == {
        3096: [3096],
        1000: [1000],
    }


def test_frequent_lengths_get_exact_size_classes():
    sizes, counts = build_size_classes({1: 10**6, 2: 3, 40: 1, 41: 10**6, 90: 2}, 3)
    assert sizes.tolist() == [1, 41, 90] and counts.tolist() == [10**6, 10**6 + 4, 2]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 10**6), min_size=1))
def test_splitting_meets_padding_limit_for_any_histogram(histogram):
    layout = plan_layout(histogram, 256, 256, 0.02)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert all(
        sum(part_lengths) == length for length, part_lengths in layout.parts.items()
    )
    assert (
        sum(bins * (pattern @ layout.sizes) for pattern, bins in layout.plan)
        == total_tokens
    )
    assert 0.98 * 256 * (sum(bins for _, bins in layout.plan) - 1) <= total_tokens


def test_handles_empty_input(spark):
    assert queries.packing_layout(create_docs_df(spark, [])).count() == 0


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "length long, size string, piece string, rank string, offset int"
    chunks = spark.createDataFrame([(3, "a", "b", "c", 9)] * 2, schema)
    assert count_rows(pack_chunks(chunks, 8)) == {
        (3, "a", "b", "c", 0, 0): 1,
        (3, "a", "b", "c", 0, 3): 1,
    }
    with pytest.raises(ValueError, match="length of 1 to 2"):
        pack_chunks(chunks, 2)


def test_column_generation_reaches_the_optimum_where_first_fit_does_not():
    sizes = np.array([23, 26, 27, 51])
    counts = np.array([1200, 600, 600, 600])
    assert sum(bins for _, bins in first_fit_decreasing(sizes, counts, 100)) == 1100
    assert sum(bins for _, bins in plan_bins(sizes, counts, 100)) == 900


def test_plan_is_near_optimal_for_billions_of_items():
    sizes = np.arange(100, 300)
    counts = np.random.default_rng(0).integers(10**7, 10**9, len(sizes))
    plan = plan_bins(sizes, counts, 512)
    assert (sum(pattern * bins for pattern, bins in plan) == counts).all()
    assert sum(bins for _, bins in plan) < 1.002 * (sizes @ counts) / 512


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**6), min_size=1))
def test_plan_preserves_item_counts_and_respects_bin_capacity(histogram):
    sizes, counts = np.array(sorted(histogram.items())).T
    plan = plan_bins(sizes, counts, 40)
    assert (sum(pattern * bins for pattern, bins in plan) == counts).all()
    assert all(pattern @ sizes <= 40 and bins > 0 for pattern, bins in plan)
