"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests import awkward_chain
from tests.support import (
    assert_same_rows,
    day,
    to_sorted_rows,
    run_sql,
    get_reference_sql,
)
from tillcast.cli import discover_jobs
from tillcast.operators.incremental import TOTAL_KEYS
from tillcast.sources import files
from tillcast.sources.inputs import LEDGER
from tillcast.sources.tables import OutputDirectory
from tillcast.streaming import monitoring, sales


@pytest.mark.parametrize(
    ("job", "table", "writes_per_batch"),
    [
        ("stream_daily_totals", "sales_ledger", 1),
        ("stream_hourly_receipts", "till_receipts", 2),
        ("stream_upload_files", "sales_uploads", 3),
        ("stream_request_scoring", "endpoint_calls", 3),
        ("stream_model_errors", "sales_ledger", 2),
        ("stream_interval_alerts", "sales_ledger", 2),
    ],
)
def test_out_of_order_input_with_restart_matches_batch_result(
    spark, awkward, tmp_path, writes, job, table, writes_per_batch
):
    source = awkward_chain.write(tmp_path / "source", **{table: None})
    output = tmp_path / "output"
    rows = awkward_chain.TABLES[table][1]
    rows = random.Random(5).sample(rows, len(rows))

    def write_input_file(part: int) -> None:
        awkward_chain.write_rows(
            tmp_path / "source" / table / f"{part}.parquet", table, rows[part::3]
        )

    write_input_file(0)
    write_input_file(1)
    writes.stop_after(2 * writes_per_batch - 1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        discover_jobs()[job](spark, source, output=output, files_per_batch=1)
    write_input_file(2)
    expected = run_sql(get_reference_sql(job), awkward)
    assert_same_rows(
        discover_jobs()[job](spark, source, output=output, files_per_batch=1), expected
    )
    assert len(writes.tables) == 3 * writes_per_batch

    # Deleting the last commit log entry makes Spark replay a batch whose tables are all already written.
    for commit_file in output.glob("*/progress/commits/*2*"):
        commit_file.unlink()
    assert_same_rows(discover_jobs()[job](spark, source, output=output), expected)
    assert len(writes.tables) == 3 * writes_per_batch


def test_batch_reads_only_affected_partitions_as_history_grows(
    spark, tmp_path, monkeypatch
):
    def write_receipts_file(file_id: int, *day_offsets: int) -> None:
        timestamps = [
            awkward_chain.BASE_TIMESTAMP + timedelta(offset) for offset in day_offsets
        ]
        receipts = [
            (10 * file_id + i, 1, sold_at, 1.0, sold_at)
            for i, sold_at in enumerate(timestamps)
        ]
        awkward_chain.write_rows(
            tmp_path / "till_receipts" / f"{file_id}.parquet", "till_receipts", receipts
        )

    def run_and_record_paths() -> list[str]:
        paths = []
        real_matching = files.matching
        real_load = DataFrameReader.load

        def spy_load(reader, path=None, *args, **options):
            paths.extend(path if isinstance(path, list) else [])
            return real_load(reader, path, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "matching",
                lambda *args: paths.extend(matches := real_matching(*args)) or matches,
            )
            patch.setattr(DataFrameReader, "load", spy_load)
            sales.stream_hourly_receipts(
                spark, tmp_path, output=tmp_path / "output", files_per_batch=1
            )
        # Exclude the last read, which loads the job's result.
        return paths[:-1]

    paths_by_batch = []
    for file_id in range(6):
        write_receipts_file(file_id, 0, file_id)
        paths_by_batch.append(run_and_record_paths())
    assert len(paths_by_batch[5]) == len(paths_by_batch[1])
    assert all(
        "part=2024-06-01" in path or "part=2024-06-06" in path
        for path in paths_by_batch[5]
    )


def append_ledger_file(tmp_path, file_id: int, store: int, ds, amount: float) -> str:
    row = (file_id, ds, store, "food", amount, awkward_chain.BASE_TIMESTAMP)
    awkward_chain.write_rows(
        tmp_path / "source" / "sales_ledger" / f"{file_id}.parquet",
        "sales_ledger",
        [row],
    )
    return awkward_chain.write(tmp_path / "source", sales_ledger=None)


def test_alert_is_raised_updated_and_cleared(spark, tmp_path):
    # The latest prediction interval for this date is [50, 90].
    steps = [
        (44.0, [("below", 6.0)]),
        (2.0, [("below", 4.0)]),
        (4.0, []),
        (50.0, [("above", 10.0)]),
        (math.nan, []),
    ]
    for file_id, (amount, expected) in enumerate(steps):
        source = append_ledger_file(tmp_path, file_id, 2, day(170), amount)
        alerts = monitoring.stream_interval_alerts(
            spark, source, output=tmp_path / "output"
        )
        assert (
            to_sorted_rows(
                alerts.filter("forecaster = 'additive'").select("direction", "excess")
            )
            == expected
        )


def test_endpoint_error_metrics_are_removed_when_only_daily_total_becomes_nan(
    spark, tmp_path
):
    for file_id, (amount, expected) in enumerate(
        [(5.0, [("seven", 1)]), (5.0, [("seven", 1)]), (math.nan, [])]
    ):
        source = append_ledger_file(tmp_path, file_id, 7, day(160), amount)
        errors = monitoring.stream_model_errors(
            spark, source, output=tmp_path / "output"
        )
        assert to_sorted_rows(errors.select("endpoint", "n")) == expected


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "source" / "sales_ledger").mkdir(parents=True)
    assert sales.stream_daily_totals(
        spark, tmp_path / "source", output=tmp_path / "output"
    ).isEmpty()
    totals = sales.stream_daily_totals(
        spark,
        append_ledger_file(tmp_path, 0, 1, day(0), 2.0),
        output=tmp_path / "output",
    )
    assert to_sorted_rows(totals) == [(1, day(0), 1, 2.0, awkward_chain.BASE_TIMESTAMP)]


def test_stream_reads_from_catalog_table(spark, awkward, result):
    spark.sql("CREATE SCHEMA live")
    LEDGER.read(spark, awkward).write.saveAsTable("live.sales_ledger")
    assert_same_rows(
        sales.stream_daily_totals(spark, "live"), result("stream_daily_totals", awkward)
    )


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    totals = (
        OutputDirectory(spark, tmp_path / "output")
        .within("ledger_stream")
        .keyed("daily_totals", TOTAL_KEYS)
    )
    source = append_ledger_file(tmp_path, 0, 1, day(0), 2.0)

    def wait_for_batch(label: str) -> None:
        deadline = time.monotonic() + 120
        while not totals.has(label):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            sales.stream_daily_totals,
            spark,
            source,
            output=tmp_path / "output",
            every="1 second",
        )
        try:
            wait_for_batch("batch-0")
            # Stage the file and hard-link it into the source so the stream never reads a partial write.
            staged_file = Path(
                append_ledger_file(tmp_path / "elsewhere", 1, 1, day(0), 3.0),
                "sales_ledger",
                "1.parquet",
            )
            Path(source, "sales_ledger", "1.parquet").hardlink_to(staged_file)
            wait_for_batch("batch-1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_rows(totals.read().select("n_lines", "y")) == [(2, 5.0)]
