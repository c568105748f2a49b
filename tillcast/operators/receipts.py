"""Aggregate timestamped point-of-sale receipts into daily and hourly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    minute,
    sequence,
)

from tillcast.functions.dates import hour_number, hour_start
from tillcast.functions.numeric import finite_or_null

# Fill gaps in blocks of this many hours, so a receipt with the wrong year cannot create an oversized array.
GAP_BLOCK_HOURS = 8192


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Drop receipts with a null store or timestamp, set non-finite sales to null and deduplicate by ``receipt_id``."""
    valid_df = receipts.filter("store IS NOT NULL AND sold_at IS NOT NULL")
    return valid_df.withColumn("sales", finite_or_null("sales")).dropDuplicates(
        ["receipt_id"]
    )


def local_daily_totals(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Count and sum cleaned receipts per store and local date. Stores without an offset default to UTC.

    Offsets are whole minutes, so receipts are pre-aggregated by minute before the join to ``stores``.
    This limits join skew: even the busiest store contributes at most one row per minute.
    """
    epoch_minute = hour_number("sold_at") * 60 + minute("sold_at")
    minute_totals = receipts.groupBy("store", epoch_minute.alias("minute_no")).agg(
        count("*").alias("n_receipts"), F.sum("sales").alias("y")
    )
    local_date = expr(
        "date_from_unix_date(int(floor((minute_no + coalesce(utc_offset_min, 0)) / 1440)))"
    )
    return (
        minute_totals.join(stores.select("store", "utc_offset_min"), "store", "left")
        .groupBy("store", local_date.alias("ds"))
        .agg(F.sum("n_receipts").alias("n_receipts"), F.sum("y").alias("y"))
    )


def hourly_totals(receipts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count and sum cleaned receipts per store and UTC ``hour_start``, along with any ``extra_aggs``."""
    return receipts.groupBy(
        "store", hour_start(hour_number("sold_at")).alias("hour_start")
    ).agg(
        count("*").alias("n_receipts"),
        coalesce(F.sum("sales"), lit(0.0)).alias("y"),
        *extra_aggs,
    )


def hourly_grid(hourly_df: DataFrame) -> DataFrame:
    """Zero-fill missing hours in the output of :func:`hourly_totals`, between each store's first and last hour."""
    next_hour = lead("hour_no").over(Window.partitionBy("store").orderBy("hour_no"))
    return (
        hourly_df.withColumn("hour_no", hour_number("hour_start"))
        .withColumn("until", coalesce(next_hour - 1, "hour_no"))
        .withColumn(
            "block", explode(sequence("hour_no", "until", lit(GAP_BLOCK_HOURS)))
        )
        .withColumn(
            "grid_no",
            explode(
                sequence("block", least("until", col("block") + GAP_BLOCK_HOURS - 1))
            ),
        )
        .select(
            "store",
            hour_start("grid_no").alias("hour_start"),
            expr("if(grid_no = hour_no, n_receipts, 0)").alias("n_receipts"),
            expr("if(grid_no = hour_no, y, 0)").alias("y"),
        )
    )
