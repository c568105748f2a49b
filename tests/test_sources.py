"""Tests for input readers and output tables."""

from __future__ import annotations

import itertools
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    Stopped,
    assert_same_rows,
    day,
    to_sorted_rows,
    session_settings,
    create_df,
)
from tillcast.plans.ingestion import daily_store_totals
from tillcast.sources import files
from tillcast.sources.catalog import InputTable, SchemaError, read_source
from tillcast.sources.inputs import SALES
from tillcast.sources.scratch import get_shared_dir
from tillcast.sources.tables import OutputDirectory, partition_by_hash
from tillcast.sources.text_lines import read_lines


def pairs(spark, *rows):
    return create_df(spark, rows, "id int, value string")


def test_job_reads_catalog_table_and_publishes_view(spark, awkward, result, tmp_path):
    spark.sql("CREATE SCHEMA retail")
    SALES.read(spark, awkward).write.saveAsTable("retail.lines")
    totals = daily_store_totals(
        spark,
        "spark_catalog.retail",
        table="lines",
        output=tmp_path,
        view="retail.totals",
    )
    assert_same_rows(totals, result("daily_store_totals", awkward))
    assert_same_rows(spark.table("retail.totals"), totals)


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_read_source_supports_common_file_formats(spark, tmp_path, format):
    pairs(spark, (1, "a")).write.save(f"{tmp_path}/files", format, header=True)
    assert to_sorted_rows(
        read_source(
            spark, f"{tmp_path}/files", format, header="true", inferSchema="true"
        )
    ) == [(1, "a")]


def test_compatible_types_are_cast_to_declared_schema(spark, tmp_path):
    source_df = spark.sql(
        "SELECT '2024-01-01' AS Day, 7S AS store, TIMESTAMP '2024-01-01 01:00:00Z' AS at"
    )
    source_df.write.parquet(f"{tmp_path}/t")
    table = InputTable("t", {"day": "date", "store": "bigint", "at": "timestamp_ntz"})
    actual = table.read(spark, tmp_path)
    assert dict(actual.dtypes) == table.columns and to_sorted_rows(actual) == [
        (day(0), 7, datetime(2024, 1, 1, 1))
    ]


@pytest.mark.parametrize("read", [SALES.read, SALES.stream])
def test_invalid_source_schema_fails_fast(spark, tmp_path, read):
    spark.sql("SELECT current_date() AS date, 'many' AS sales").write.parquet(
        f"{tmp_path}/sales_ledger"
    )
    with pytest.raises(SchemaError, match="store is missing; column sales is string"):
        read(spark, tmp_path)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, 501))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1000 and all(
        line.raw_line == f"line {line.line_no}" for line in lines
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))


def test_interrupted_replace_preserves_previous_snapshot(spark, tmp_path, writes):
    OutputDirectory(spark, tmp_path).publish("t", pairs(spark, (1, "old")))
    writes.stop_after(0)
    with pytest.raises(Stopped):
        OutputDirectory(spark, tmp_path).publish("t", pairs(spark, (1, "half")))
    table = OutputDirectory(spark, tmp_path).snapshot("t")
    assert to_sorted_rows(table.read()) == [(1, "old")]
    assert to_sorted_rows(
        table.replace(table.read().withColumn("value", lit("new")))
    ) == [(1, "new")]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/t")) == [(1, "new")]
    archived_df = spark.read.parquet(
        f"{tmp_path}/_replaced/t", recursiveFileLookup=True
    )
    assert to_sorted_rows(archived_df) == [(1, "half"), (1, "old")]


@pytest.fixture
def stop_at_move(monkeypatch):
    """Return a function that makes the job raise ``Stopped`` just before the nth subsequent rename."""

    def inject_failure(fail_on_call: int) -> None:
        original_move = files.move
        call_counter = itertools.count(1)

        def move_or_fail(*args):
            if next(call_counter) == fail_on_call:
                raise Stopped
            original_move(*args)

        monkeypatch.setattr(files, "move", move_or_fail)

    return inject_failure


def test_failure_between_renames_preserves_previous_snapshot(
    spark, tmp_path, stop_at_move
):
    OutputDirectory(spark, tmp_path).publish("t", pairs(spark, (1, "old")))
    stop_at_move(2)
    with pytest.raises(Stopped):
        OutputDirectory(spark, tmp_path).publish("t", pairs(spark, (1, "new")))
    assert to_sorted_rows(OutputDirectory(spark, tmp_path).snapshot("t").read()) == [
        (1, "old")
    ]


@pytest.mark.parametrize("move", [1, 2, 4])
def test_batch_interrupted_mid_commit_is_applied_exactly_once(
    spark, tmp_path, stop_at_move, move
):
    def merge_batch(label: str):
        table = OutputDirectory(spark, tmp_path).keyed(
            "t", ["id"], partition_by_hash("id", 3)
        )
        table.merge(
            spark.range(9).selectExpr("id", "1L AS n"),
            label,
            lambda df: df.groupBy("id").agg(sum_expr),
        )
        return table

    sum_expr = F.sum("n").alias("n")
    merge_batch("first")
    stop_at_move(move)
    with pytest.raises(Stopped):
        merge_batch("second")
    assert to_sorted_rows(merge_batch("second").read()) == [
        (key, 2) for key in range(9)
    ]


@pytest.mark.parametrize("move", [1, 2])
def test_first_batch_interrupted_mid_commit_is_applied_exactly_once(
    spark, tmp_path, stop_at_move, move
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = OutputDirectory(spark, tmp_path).keyed(
        "t", ["id"], partition_by_hash("id", 3)
    )
    duplicated_df = spark.range(18).selectExpr("id % 9 AS id", "1L AS n")
    stop_at_move(move)
    with pytest.raises(Stopped):
        table.merge(duplicated_df, "first", sum_by_id)
    table.merge(duplicated_df, "first", sum_by_id)
    assert to_sorted_rows(table.read()) == [(key, 2) for key in range(9)]


def test_append_once_is_idempotent_for_labels_with_special_characters(spark, tmp_path):
    table = OutputDirectory(spark, tmp_path).log("t")
    labels = ["a-1", "1", "a 1", "a/1", "*"]
    for i, label in enumerate(labels * 2):
        table.append_once(label, lambda: pairs(spark, (i, label)))
    assert to_sorted_rows(table.read()) == list(enumerate(labels))
    assert to_sorted_rows(spark.read.parquet(table.location).drop("batch")) == list(
        enumerate(labels)
    )


@pytest.mark.parametrize("initial_rows", [1, 20_000])
def test_upserts_and_deletes_are_visible_to_table_and_parquet_readers(
    spark, tmp_path, initial_rows
):
    table = OutputDirectory(spark, tmp_path).keyed("t", ["id"], partition_by_hash("id"))
    expected = {key: f"first {key}" for key in range(initial_rows)}
    table.upsert(pairs(spark, *expected.items()), "initial")
    for batch in range(6):
        changes = {
            batch % 4: f"batch {batch}",
            (batch + 3) % 5: "gone",
            -batch - 1: None,
        }
        table.upsert(
            pairs(spark, *changes.items()),
            f"batch-{batch}",
            delete_when=col("value") == "gone",
        )
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if value != "gone"
        }
        assert to_sorted_rows(table.read()) == sorted(expected.items())
    table.upsert(pairs(spark, (0, "replayed")), "batch-0")
    assert to_sorted_rows(table.read()) == sorted(expected.items())
    assert to_sorted_rows(spark.read.parquet(table.location).drop("part")) == sorted(
        expected.items()
    )
