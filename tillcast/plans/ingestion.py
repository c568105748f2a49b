"""Sales ingestion jobs: load uploads, validate the ledger, and aggregate sales lines and receipts into time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tillcast.operators import incremental, receipts, validation
from tillcast.operators.incremental import TOTAL_KEYS
from tillcast.operators.timeline import aggregate_weekly_and_monthly
from tillcast.plans.common import (
    STORE_KEYS,
    read_store_hourly_totals,
    read_store_totals,
)
from tillcast.sources.inputs import LEDGER, LOADED_SALES, RECEIPTS, STORES, UPLOADS
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory, generate_batch_label
from tillcast.sources.text_lines import read_lines


def load_sales_uploads(
    spark: SparkSession,
    source: str,
    *,
    text_files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse uploaded "date,store,sales" lines, and return the status and typed values of each.

    Reads the uploads table, or the files at ``text_files``, in which case ``upload_id`` is a hash
    of the file name, line number and raw text. Valid lines are appended to ``accepted_sales`` and
    invalid ones to ``quarantined_lines``. The load is idempotent: existing lines are skipped, so
    a re-uploaded file adds only its new or changed lines.
    """
    if text_files:
        lines = read_lines(spark, text_files).withColumn(
            "upload_id", xxhash64("file_name", "line_no", "raw_line")
        )
    else:
        lines = UPLOADS.read(spark, source)
    classified = validation.classify_lines(lines)
    output_dir = OutputDirectory(spark, output)
    filters_by_table = {
        "accepted_sales": validation.accepted_lines,
        "quarantined_lines": validation.rejected_lines,
    }
    for table_name, filter_lines in filters_by_table.items():
        incremental.append_unseen(
            output_dir.log(table_name),
            filter_lines(classified),
            ["file_name", "upload_id"],
        )
    return classified.select("upload_id", "status", "ds", "store", "sales")


def ledger_quality_report(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Count duplicates, null dates, missing or non-positive sales and late arrivals per store, before training."""
    ledger = LEDGER.only("line_id", "date", "store", "sales", "loaded_at").read(
        spark, source, table
    )
    return validation.ledger_quality(ledger, STORES.read(spark, source))


def daily_store_totals(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    output: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Aggregate sales lines to one total per store and day, and publish them as ``daily_totals``.

    If ``view`` is set, the latest totals are registered in the catalog under that name for SQL access.
    """
    totals_table = OutputDirectory(spark, output).snapshot("daily_totals")
    totals = totals_table.replace(read_store_totals(spark, source, table))
    if view:
        totals_table.expose(view)
    return totals


def weekly_monthly_totals(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Roll up each store's daily totals to weeks and months, flagging incomplete periods."""
    return aggregate_weekly_and_monthly(
        read_store_totals(spark, source, table), STORE_KEYS
    )


def daily_totals_from_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate timestamped receipts by store and date, in each store's local time."""
    valid_receipts = receipts.clean_receipts(RECEIPTS.read(spark, source))
    return receipts.local_daily_totals(valid_receipts, STORES.read(spark, source))


def hourly_sales_grid(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate receipts into a regular hourly series per store, zero-filling hours with no receipts."""
    return receipts.hourly_grid(read_store_hourly_totals(spark, source))


def merge_late_sales(
    spark: SparkSession,
    source: str,
    *,
    cutoff: str = "2024-06-01 00:00:00",
    batches: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge newly loaded sales lines into ``current_totals``, however late they arrive.

    The table is seeded from ``initial_totals``, which aggregates the lines loaded before ``cutoff``. Each
    run reads the ledger files not yet recorded in ``merged_files`` and recomputes the affected daily
    totals in ``batches`` batches, assigning each total by its latest load time. No line is missed or
    double-counted, regardless of load time, and an interrupted run resumes automatically. Returns every
    total alongside its initial value.
    """
    ledger = LOADED_SALES.read_with_files(spark, source)
    output_dir = OutputDirectory(spark, output)
    totals_table = output_dir.keyed("current_totals", TOTAL_KEYS)
    merged_files_log = output_dir.log("merged_files")
    new_files, new_lines = incremental.find_unprocessed_files(ledger, merged_files_log)
    is_initial = col("loaded_at") < lit(cutoff).cast("timestamp_ntz")
    initial_snapshot = output_dir.snapshot("initial_totals")
    if not initial_snapshot.exists():
        initial_snapshot.replace(
            incremental.aggregate_ledger_lines(ledger.filter(is_initial))
        )
        new_lines = new_lines.filter(~is_initial)
    totals_table.upsert(initial_snapshot.read(), "initial")
    affected_days = materialize(incremental.get_affected_days(new_lines))
    for batch in incremental.split_into_batches(
        affected_days, "last_loaded_at", batches
    ):
        incremental.recompute_daily_totals(totals_table, ledger, batch)
    if not new_files.isEmpty():
        merged_files_log.append_once(generate_batch_label("merge"), lambda: new_files)

    initial_totals = initial_snapshot.read().selectExpr(
        *TOTAL_KEYS, "y AS y_before", "n_lines AS n_before"
    )
    action = "CASE WHEN n_before IS NULL THEN 'inserted' WHEN n_before < n_lines THEN 'updated' ELSE 'unchanged' END"
    joined = totals_table.read().join(
        initial_totals.hint("merge"), list(TOTAL_KEYS), "left"
    )
    return joined.selectExpr(
        *TOTAL_KEYS, "y_before", "y", "n_lines", f"{action} AS action"
    )
