"""Streaming ingestion of sales from ledger lines, point-of-sale receipts and uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillcast.operators import validation
from tillcast.operators.incremental import TOTAL_KEYS, merge_sales_lines
from tillcast.operators.receipts import hourly_totals, clean_receipts
from tillcast.sources.inputs import LOADED_SALES, RECEIPTS, UPLOADS
from tillcast.sources.scratch import cached
from tillcast.sources.tables import OutputDirectory, partition_by_day, partition_by_hash
from tillcast.streaming.runner import consume_stream


def stream_daily_totals(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep ``ledger_stream/daily_totals`` current from the ledger, however late its lines come."""
    output_dir = OutputDirectory(spark, output).within("ledger_stream")
    totals_table = output_dir.keyed("daily_totals", TOTAL_KEYS)

    def process_batch(lines: DataFrame, label: str) -> None:
        merge_sales_lines(totals_table, lines, label)

    consume_stream(
        LOADED_SALES, source, process_batch, output_dir, files_per_batch, every
    )
    return totals_table.read().select("store", "ds", "n_lines", "y", "last_loaded_at")


def stream_hourly_receipts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``receipt_stream/hourly_totals``, deduplicating receipts across batches.

    ``n_late`` counts receipts that arrived more than an hour after the sale; they are still included
    in the totals. Each batch reads and writes only the daily partitions of its own receipts.
    """
    output_dir = OutputDirectory(spark, output).within("receipt_stream")
    receipts_table = output_dir.partitioned("receipts", partition_by_day("sold_at"))
    totals_table = output_dir.keyed(
        "hourly_totals", ["store", "hour_start"], partition_by_day("hour_start")
    )

    def sum_hourly_totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*totals_table.keys).agg(
            *[F.sum(name).alias(name) for name in ("n_receipts", "y", "n_late")]
        )

    def process_batch(receipts: DataFrame, label: str) -> None:
        new_receipts = receipts_table.append_unseen(
            clean_receipts(receipts), label, ["receipt_id"]
        )
        n_late = expr("count_if(received_at > sold_at + INTERVAL 1 HOUR)").alias(
            "n_late"
        )
        totals_table.merge(
            hourly_totals(new_receipts, n_late), label, sum_hourly_totals
        )

    consume_stream(RECEIPTS, source, process_batch, output_dir, files_per_batch, every)
    return totals_table.read()


def _aggregate_file_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in ("n_ok", "n_skipped", "n_rejected")],
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
        F.sum("total_sales").alias("total_sales"),
    )


def stream_upload_files(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate uploaded lines as they arrive and maintain per-file statistics in ``upload_stream/file_tallies``.

    Valid lines are appended to ``accepted_sales`` and rejected lines to ``quarantined_lines``, in the same directory.
    """
    output_dir = OutputDirectory(spark, output).within("upload_stream")
    file_stats_table = output_dir.keyed(
        "file_tallies", ["file_name"], partition_by_hash("file_name")
    )

    def process_batch(lines: DataFrame, label: str) -> None:
        with cached(validation.classify_lines(lines)) as classified:
            output_dir.log("accepted_sales").append_once(
                label, lambda: validation.accepted_lines(classified)
            )
            output_dir.log("quarantined_lines").append_once(
                label, lambda: validation.rejected_lines(classified)
            )
            line_stats = classified.select(
                "file_name",
                (col("status") == "ok").cast("long").alias("n_ok"),
                col("status")
                .isin(*validation.SKIPPED_STATUSES)
                .cast("long")
                .alias("n_skipped"),
                validation.is_rejected().cast("long").alias("n_rejected"),
                col("ds").alias("first_ds"),
                col("ds").alias("last_ds"),
                col("sales").alias("total_sales"),
            )
            file_stats_table.merge(line_stats, label, _aggregate_file_stats)

    consume_stream(UPLOADS, source, process_batch, output_dir, files_per_batch, every)
    return file_stats_table.read()
