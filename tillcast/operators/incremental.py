"""Incremental table updates for scheduled batch loads and streaming.

Updates are idempotent, and late-arriving or out-of-order rows are never skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillcast.functions.numeric import finite_or_null, is_finite
from tillcast.operators.pruning import filter_to_range
from tillcast.operators.skew import max_row_per_key
from tillcast.sources.catalog import FILE_COLUMNS
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import AppendTable, UpsertTable, generate_batch_label

TOTAL_KEYS = ("store", "ds")
FORECAST_KEYS = ("store", "forecaster", "ds")


def find_unprocessed_files(
    rows: DataFrame, processed_files: AppendTable
) -> tuple[DataFrame, DataFrame]:
    """Return the source files not in ``processed_files``, and the rows of all files at least as new as the oldest one.

    Rewritten files and sources without file metadata are treated as new.
    Filtering on modification time lets Spark skip older files without opening them.
    """
    new_files = rows.select(*FILE_COLUMNS).distinct()
    if processed_files.exists():
        new_files = new_files.join(
            processed_files.read(), list(FILE_COLUMNS), "left_anti"
        )
    new_files = materialize(new_files)
    file_count, min_mtime = new_files.agg(
        count("*"), F.min(unix_micros("file_modification_time"))
    ).first()
    if min_mtime is None:
        return new_files, rows if file_count else rows.limit(0)
    return new_files, rows.filter(
        col("file_modification_time") >= timestamp_micros(lit(min_mtime))
    )


def split_into_batches(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split rows into at most ``num_batches`` ordered, equal-width ranges of an integer or timestamp column."""
    if num_batches < 1:
        raise ValueError(f"There must be at least one batch, got {num_batches}.")
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    batches, remaining = [], df
    for upper_bound in sorted(
        {
            min_value + (max_value - min_value) * i // num_batches
            for i in range(1, num_batches + 1)
        }
    ):
        in_batch = col(column) <= lit(str(upper_bound)).cast(df.schema[column].dataType)
        batches.append(remaining.filter(in_batch))
        remaining = df.filter(~in_batch)
    return batches


def append_unseen(
    table: AppendTable, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append and return the rows whose ``keys`` are not yet in the table. ``rows`` must already be deduplicated."""
    if table.exists():
        rows = rows.join(
            filter_to_range(table.read(), rows, keys[0]), list(keys), "left_anti"
        ).to(rows.schema)
    return table.append_once(generate_batch_label("load"), lambda: rows)


def _lines_to_partial_totals(lines: DataFrame) -> DataFrame:
    return lines.filter("store IS NOT NULL AND date IS NOT NULL").selectExpr(
        "store",
        "date AS ds",
        "1L AS n_lines",
        "sales AS raw_sum",
        "loaded_at AS last_loaded_at",
    )


def _combine_totals(rows: DataFrame) -> DataFrame:
    # Store raw_sum alongside y: a null y alone cannot distinguish a NaN sum, which permanently
    # invalidates the day's total, from a day that has no values yet.
    totals = rows.groupBy(*TOTAL_KEYS).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("raw_sum").alias("raw_sum"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return totals.withColumn("y", finite_or_null("raw_sum"))


def aggregate_ledger_lines(lines: DataFrame) -> DataFrame:
    """Aggregate ledger lines into rows matching the daily totals table schema."""
    return _combine_totals(_lines_to_partial_totals(lines))


def get_affected_days(lines: DataFrame) -> DataFrame:
    """Return each distinct store and date in the ledger lines, with its ``last_loaded_at``."""
    return aggregate_ledger_lines(lines).select(*TOTAL_KEYS, "last_loaded_at")


def merge_sales_lines(
    totals_table: UpsertTable, lines: DataFrame, batch_label: str
) -> None:
    """Merge a batch of ledger lines into the daily totals table. Lines may have any date but must be unprocessed."""
    totals_table.merge(_lines_to_partial_totals(lines), batch_label, _combine_totals)


def recompute_daily_totals(
    totals_table: UpsertTable, ledger: DataFrame, affected_days: DataFrame
) -> None:
    """Recompute and upsert the totals for ``affected_days`` from ``ledger``, so reprocessing lines is safe.

    ``affected_days`` is the output of :func:`get_affected_days`. It is read twice, so materialize it first.
    """
    recomputed = filter_to_range(
        aggregate_ledger_lines(ledger), affected_days, "ds"
    ).join(affected_days, list(TOTAL_KEYS), "left_semi")
    totals_table.upsert(recomputed, generate_batch_label("refresh"))


def newest_forecasts(issued: DataFrame) -> DataFrame:
    """Return the latest finite forecast per store, forecaster and date. Non-finite bounds are set to null."""
    valid_df = issued.filter(isnotnull("store") & isnotnull("ds") & is_finite("yhat"))
    cleaned_df = valid_df.withColumns(
        {bound: finite_or_null(bound) for bound in ("yhat_upper", "yhat_lower")}
    )
    return max_row_per_key(cleaned_df, FORECAST_KEYS, ["issued_on", "forecast_id"])


def merge_issued_forecasts(forecasts_table: UpsertTable, issued: DataFrame) -> None:
    """Idempotently upsert into the latest-forecasts table. An older forecast never overwrites a newer one."""
    forecasts_table.merge(issued, generate_batch_label("issues"), newest_forecasts)
