"""Tests for data skew, very long texts and executor loss."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import create_docs_df, edge_case_rows, random_text, count_rows
from tillcast.llm import exact_dedup, queries
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.near_duplicates import near_copies
from tillcast.llm.repeated_passages import remove_repeats

OPERATORS = {
    "exact copies": exact_dedup.exact_copies,
    "near copies": near_copies,
    "repeats": lambda docs: remove_repeats(docs).drop("spans"),
    "licences": lambda docs: scan_licenses(docs).documents.select("doc_id", "score"),
    "packing": queries.packing_layout,
}


def test_skewed_group_is_spread_across_ranges(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'one text', string(hash(id))) AS text"
    )
    range_counts = exact_dedup._sorted_runs(docs, 30).groupBy("range").count()
    assert range_counts.agg(F.max("count")).first()[0] < 600


def test_removes_thousands_of_repeats_from_multi_megabyte_text(spark):
    lines = [f"{i:07d}" * 15 for i in range(20_000)]
    short_docs = [
        (i + 1, f"<{lines[i]} {lines[i + 1]}>") for i in range(0, len(lines), 4)
    ]
    actual = (
        remove_repeats(create_docs_df(spark, [(0, " ".join(lines)), *short_docs]))
        .filter("doc_id = 0")
        .first()
    )
    assert [tuple(span) for span in actual.spans] == [
        (106 * i, 106 * i + 211) for i in range(0, len(lines), 4)
    ]
    assert len(actual.kept) == actual.n_bytes - 211 * len(short_docs)


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_are_unchanged_after_executor_loss(spark, monkeypatch, operator):
    docs = create_docs_df(
        spark, [*edge_case_rows(), (1, random_text(101, 60) + " All rights reserved.")]
    )
    expected = count_rows(OPERATORS[operator](docs))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_checkpoint = type(docs).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_with_executor_loss)
    assert count_rows(OPERATORS[operator](docs)) == expected
