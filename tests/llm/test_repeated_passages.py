"""Test suffix-array deduplication against a brute-force sliding-window count."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import create_docs_df, edge_case_rows, random_text, count_rows
from tillcast.llm import queries
from tillcast.llm.kernels import suffixes
from tillcast.llm.repeated_passages import ShardingConfig, remove_repeats


def brute_force_remove_repeats(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield row[0], len(text), spans, bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def test_report_matches_brute_force(spark, chain, documents):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(
            [(row["doc_id"], row["text"]) for row in documents], 200
        )
    )
    assert count_rows(queries.repeated_passage_report(spark, chain)) == expected


def edge_case_repeat_rows():
    passage = random_text(1, 80)
    min_length_passage = random_text(2, 100)[:200]
    rows = edge_case_rows() + [
        (doc_id, f"{random_text(10 + doc_id, 50)} {passage} {random_text(doc_id, 9)}")
        for doc_id in range(40)
    ]
    rows += [
        (50, f"<{min_length_passage}>"),
        (51, f"[{min_length_passage}]"),
        (52, f"<{random_text(3, 100)[:199]}>"),
        (53, f"[{random_text(3, 100)[:199]}]"),
    ]
    rows += [
        (60, "z" * 201),
        (61, "y" * 200),
        (62, "é" + "xw" * 3000 + "è"),
        (63, random_text(4, 60) * 2),
    ]
    # Concatenating documents 70 and 71 would duplicate 72, but matches never cross document boundaries.
    rows += [
        (70, random_text(5, 100)[:150]),
        (71, random_text(5, 100)[150:300]),
        (72, random_text(5, 100)[:300]),
    ]
    return rows + [
        (80, "é" + "語" * 30 + random_text(6, 30) + "é"),
        (81, "ĩ" + "語" * 30 + random_text(6, 30) + "è"),
    ]


def test_handles_boundaries_periodic_text_and_edge_case_rows(spark):
    rows = edge_case_repeat_rows()
    actual = collect_results(remove_repeats(create_docs_df(spark, rows)))
    assert actual == Counter(brute_force_remove_repeats(rows, 200))
    assert {
        (50, 202, ((1, 201),), b"<>"),
        (60, 201, ((0, 201),), b""),
        (61, 200, (), b"y" * 200),
    } <= set(actual)


def test_oversized_shards_and_small_chunks_do_not_affect_results(
    spark, without_broadcasts
):
    rows = edge_case_repeat_rows()
    sharding = ShardingConfig(chunk_bytes=300, few=2, home_bytes=1000)
    assert collect_results(
        remove_repeats(create_docs_df(spark, rows), 200, sharding)
    ) == Counter(brute_force_remove_repeats(rows, 200))


def test_removes_short_repeats_over_two_letter_alphabet(spark):
    rows = [(doc_id, random_text(doc_id, 60, "ab")) for doc_id in range(30)]
    assert collect_results(remove_repeats(create_docs_df(spark, rows), 14)) == Counter(
        brute_force_remove_repeats(rows, 14)
    )


def test_handles_empty_input(spark):
    assert remove_repeats(create_docs_df(spark, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=9, max_size=300).map(bytes),
    st.sampled_from([2, 8192]),
)
def test_suffix_array_order_and_common_prefix_lengths(text, batch_size):
    data = np.frombuffer(text, np.uint8)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "SLAB", batch_size)
        order = suffixes.suffix_array(data, 9)
        full_window_starts = order[order <= len(text) - 9]
        lengths = suffixes.common_prefix_lengths(data, full_window_starts, 9)
    prefixes = [text[start : start + 9] for start in full_window_starts]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
