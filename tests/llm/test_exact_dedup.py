"""Tests for sort-based exact deduplication."""

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.samples import (
    create_docs_df,
    nulls_last,
    edge_case_rows,
    random_text,
    count_rows,
)
from tillcast.llm import exact_dedup, queries, queries_sql
from tillcast.llm.ranges import to_sortable_key, find_range_index, sample_splitters

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=nulls_last),
            len(ids),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=nulls_last))
    )


def test_report_matches_sql(spark, chain):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{chain}/documents.parquet").create_view("documents")
        expected = Counter(connection.sql(queries_sql.EXACT_COPY_GROUPS).fetchall())
    assert count_rows(queries.exact_copy_groups(spark, chain)) == expected


@pytest.mark.parametrize("ranges", [1, 13])
def test_cross_range_groups_and_edge_cases_match_brute_force(
    spark, without_broadcasts, ranges
):
    rows = edge_case_rows() + [(i, "one\ttext " + "\n" * (i % 3)) for i in range(300)]
    rows += [(300 + i, random_text(1, 20) + str(i % 70)) for i in range(200)]
    rows += [
        (600, "One text "),
        (601, "one text"),
        (602, "one text "),
        (603, "one\x0b\x0ctext\r"),
    ]
    assert count_rows(
        exact_dedup.exact_copies(create_docs_df(spark, rows), ranges), *COLUMNS
    ) == brute_force_dedup(rows)


def test_checksum_collision_does_not_merge_groups(spark):
    # The two words have the same CRC-32.
    rows = [(i, ("plumless", "buckeroo")[i % 2].rjust(40, "x")) for i in range(40)]
    assert count_rows(
        exact_dedup.exact_copies(create_docs_df(spark, rows), 9), *COLUMNS
    ) == brute_force_dedup(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = create_docs_df(spark, edge_case_rows())
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -7,
        -6,
        -5,
        -5,
        -4,
        -3,
        -2,
        2**63 - 1,
    ]


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(create_docs_df(spark, [])).count() == 0


def test_splitters_produce_balanced_ordered_ranges(spark):
    df = spark.range(-5000, 5000)
    key = to_sortable_key(col("id"))
    grouped = df.groupBy(
        find_range_index(key, sample_splitters(df, key, 10)).alias("range")
    )
    ranges = sorted(grouped.agg(F.min("id"), F.max("id")).collect())
    assert [index for index, _, _ in ranges] == list(range(10))
    assert all(prev[2] + 1 == curr[1] for prev, curr in zip(ranges, ranges[1:]))
    assert max(max_id - min_id for _, min_id, max_id in ranges) < 1600
