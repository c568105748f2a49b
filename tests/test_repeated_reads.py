"""Incremental jobs avoid redundant scans of their input."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, udf
from pyspark.sql.streaming import StreamingQuery

from tests import awkward_chain
from tests.support import day, to_sorted_rows, tasks_per_stage
from tillcast.plans import ingestion
from tillcast.sources.catalog import InputTable
from tillcast.sources.tables import UpsertTable, OutputDirectory, partition_by_hash
from tillcast.streaming import monitoring

MAY = datetime(2024, 5, 1)


def june(day_of_month: int) -> datetime:
    return datetime(2024, 6, day_of_month)


def append_ledger_file(source, name: str, lines: list[tuple]) -> None:
    """Append a file of synthetic (store, date, amount, load time) lines to the ledger."""
    rows = [
        (line_id, ds, store, "food", amount, loaded_at)
        for line_id, (store, ds, amount, loaded_at) in enumerate(lines)
    ]
    awkward_chain.write_rows(
        source / "sales_ledger" / f"{name}.parquet", "sales_ledger", rows
    )


def publish(source, intervals: list[tuple]) -> None:
    """Write synthetic forecasts from (store, date, lower bound, upper bound) tuples, ordered oldest to newest."""
    rows = [
        (forecast_id, store, "additive", day(-1), ds, 15.0, upper, lower)
        for forecast_id, (store, ds, lower, upper) in enumerate(intervals)
    ]
    awkward_chain.write_rows(
        source / "issued_forecasts.parquet", "issued_forecasts", rows
    )


@pytest.mark.parametrize("batches", [2, 3])
def test_late_sales_merge_scans_ledger_once_per_batch(
    spark, tmp_path, monkeypatch, writes, batches
):
    lines = [
        (1, day(0), 1.0, MAY),
        *[(1, day(offset), 2.0, june(1 + offset)) for offset in range(6)],
    ]
    append_ledger_file(tmp_path, "a", lines)
    lines_read = spark.sparkContext.accumulator(0)
    original_read = InputTable.read_with_files
    count_line = udf(lambda: lines_read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        InputTable,
        "read_with_files",
        lambda *args: original_read(*args).filter(count_line()),
    )
    merged = ingestion.merge_late_sales(spark, tmp_path, batches=batches)
    assert [row[3] for row in to_sorted_rows(merged)] == [3.0] + [2.0] * 5
    assert writes.tables.count("current_totals") == 1 + batches
    # The three extra scans list the files, aggregate the initial load and find the dates of late-arriving lines.
    assert lines_read.value == (3 + batches) * len(lines)


def test_day_spanning_multiple_batches_is_aggregated_once(spark, tmp_path, monkeypatch):
    append_ledger_file(
        tmp_path,
        "a",
        [
            (1, day(0), 1.0, june(1)),
            (2, day(0), 2.0, june(1)),
            (2, day(0), 4.0, june(20)),
        ],
    )
    upserted, original_upsert = [], UpsertTable.upsert

    def spy_upsert(table, df, label):
        upserted.append(to_sorted_rows(df.select("store", "y")))
        original_upsert(table, df, label)

    monkeypatch.setattr(UpsertTable, "upsert", spy_upsert)
    ingestion.merge_late_sales(spark, tmp_path)
    assert upserted == [[], [(1, 1.0)], [(2, 6.0)]]


def test_late_sales_merge_handles_nulls_and_duplicates(spark, tmp_path):
    lines = [
        *[(1, day(0), 1.0, MAY), (1, day(0), 2.0, june(2)), (1, day(0), 4.0, None)],
        *[(2, day(0), math.nan, MAY), (2, day(0), 1.0, june(9))],
        *[(3, day(0), None, MAY), (3, day(0), 1.0, june(20))],
        *[(4, day(0), 1.0, MAY), (4, day(0), 4.0, None)],
        *[(5, day(-900), None, june(1)), (6, day(0), 1.0, None)],
        *[(None, day(0), 1.0, june(30)), (1, None, 1.0, june(30))],
    ]
    for name, file_lines in (("a", lines), ("copy", lines), ("blank", [])):
        append_ledger_file(tmp_path, name, file_lines)
    assert to_sorted_rows(ingestion.merge_late_sales(spark, tmp_path)) == [
        (1, day(0), 2.0, 14.0, 6, "updated"),
        (2, day(0), None, None, 4, "updated"),
        (3, day(0), None, 2.0, 4, "updated"),
        (4, day(0), 2.0, 2.0, 2, "unchanged"),
        (5, day(-900), None, None, 2, "inserted"),
    ]


def test_first_upsert_writes_directly_to_table(spark, tmp_path):
    table = OutputDirectory(spark, tmp_path).keyed("t", ["id"], partition_by_hash("id"))
    with tasks_per_stage(spark) as task_counts:
        table.upsert(spark.range(4), "first", delete_when=col("id") == 2)
    # Two stages repartition and write the rows, and a third writes the schema file.
    assert len(task_counts) == 3
    assert to_sorted_rows(table.read()) == [(0,), (1,), (3,)]


def test_alert_stream_reads_each_micro_batch_once(spark, tmp_path, monkeypatch):
    publish(tmp_path, [(1, day(0), 10.0, 20.0)])
    for name in "ab":
        append_ledger_file(tmp_path, name, [(1, day(0), 4.0, MAY)] * 3)
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or original_stop(query),
    )
    spark.catalog.clearCache()
    alerts = monitoring.stream_interval_alerts(spark, tmp_path, files_per_batch=1)
    assert to_sorted_rows(alerts.select("direction", "excess")) == [("above", 4.0)]
    # numInputRows counts a micro-batch's rows on every scan, so a repeated read would inflate it.
    assert [batch.numInputRows for batch in progress] == [3, 3]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_alerts_read_only_month_partitions_spanned_by_intervals(
    spark, tmp_path, monkeypatch
):
    publish(tmp_path, [(1, day(40), 10.0, 20.0)])
    append_ledger_file(
        tmp_path, "a", [(1, day(offset), 4.0, MAY) for offset in (0, 40, 80)]
    )
    paths = []
    original_read_keys = UpsertTable.read_keys

    def spy_read_keys(table, keys_df):
        df = original_read_keys(table, keys_df)
        paths.extend(df.inputFiles())
        return df

    monkeypatch.setattr(UpsertTable, "read_keys", spy_read_keys)
    alerts = monitoring.stream_interval_alerts(
        spark, tmp_path, output=tmp_path / "output"
    )
    assert to_sorted_rows(alerts.select("ds")) == [(day(40),)]
    assert {path.split("/")[-2] for path in paths} == {"part=2024-02-01"}
    assert (
        spark.read.parquet(f"{tmp_path}/output/alert_stream/daily_totals").count() == 3
    )


def test_alerts_handle_nulls_and_duplicates(spark, tmp_path):
    store_days = [
        (1, day(0)),
        (1, day(70)),
        (2, day(0)),
        (3, day(0)),
        (4, day(0)),
        (None, day(0)),
        (1, None),
    ]
    amounts = [1.0, 15.0, None, math.nan, 1.0, 1.0, 1.0]
    publish(
        tmp_path,
        [(*key, 10.0, 20.0) for key in store_days * 2] + [(4, day(0), 10.0, None)],
    )
    lines = [(*key, amount, MAY) for key, amount in zip(store_days, amounts)]
    for name, file_lines in (("a", lines), ("copy", lines), ("blank", [])):
        append_ledger_file(tmp_path, name, file_lines)
    alerts = monitoring.stream_interval_alerts(spark, tmp_path, files_per_batch=1)
    assert to_sorted_rows(alerts.select("store", "ds", "direction", "excess")) == [
        (1, day(0), "below", 8.0),
        (1, day(70), "above", 10.0),
    ]


def test_totals_are_stored_even_if_no_interval_is_published(spark, tmp_path):
    publish(tmp_path, [])
    append_ledger_file(tmp_path, "a", [(1, day(0), 4.0, MAY)])
    assert monitoring.stream_interval_alerts(
        spark, tmp_path, output=tmp_path / "output"
    ).isEmpty()
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/alert_stream/daily_totals").select("y")
    ) == [(4.0,)]
