"""Date operations on time series: gap detection, daily grids, future dates and resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    trunc,
    when,
)

from tillcast.operators.series import time_ordered_window, series_window
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON


def days_to_next_row(keys: Sequence[str]) -> Column:
    """Return the number of calendar days until the next row in the series, or 1 for the last row."""
    return coalesce(datediff(lead("ds").over(time_ordered_window(keys)), "ds"), lit(1))


def repeat_daily(df: DataFrame, num_days: Column) -> DataFrame:
    """Explode each row into ``num_days`` consecutive dates from ``ds``, with the zero-based offset in ``days_on``."""
    return (
        df.withColumn("_days", num_days)
        .withColumn("days_on", explode(expr("sequence(0, _days - 1)")))
        .withColumn("ds", date_add("ds", "days_on"))
        .drop("_days")
    )


def daily_grid(
    df: DataFrame, keys: Sequence[str], forward_fill_columns: Sequence[str] = ()
) -> DataFrame:
    """Fill in missing dates so each series has one row per day from its first date to its last.

    Added rows have a null ``y`` and take ``forward_fill_columns`` from the preceding row.
    """
    grid = repeat_daily(df, days_to_next_row(keys))
    return grid.select(
        *keys, "ds", expr("if(days_on = 0, y, NULL)").alias("y"), *forward_fill_columns
    )


def with_future_days(
    df: DataFrame, keys: Sequence[str], periods: int = HORIZON
) -> DataFrame:
    """Extend each series by ``periods`` days, with a null ``y`` and ``lead_days`` starting at 1."""
    if periods < 0:
        raise ValueError(f"A number of periods cannot be negative, got {periods}.")
    is_last = col("ds") == F.max("ds").over(series_window(keys))
    extended = repeat_daily(df, when(is_last, periods + 1).otherwise(1))
    return extended.select(
        *keys, "ds", expr("if(days_on = 0, y, NULL) AS y"), expr("days_on AS lead_days")
    )


def future_frame(
    df: DataFrame,
    keys: Sequence[str],
    periods: int = HORIZON,
    include_history: bool = True,
) -> DataFrame:
    """Return the next ``periods`` dates of each series and, optionally, its historical dates (``lead_days`` 0)."""
    dates = with_future_days(
        df.select(*keys, "ds", lit(None).alias("y")), keys, periods
    ).drop("y")
    return dates if include_history else dates.filter("lead_days > 0")


def find_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find ranges of missing or null days between two non-null observations.

    ``n_reported`` counts the days in a gap that have a row with a null value.
    """
    window = time_ordered_window(keys)
    observed = df.withColumn("_place", row_number().over(window)).filter(
        "y IS NOT NULL"
    )
    gaps = observed.select(
        *keys,
        date_add(lag("ds").over(window), 1).alias("gap_start"),
        date_sub("ds", 1).alias("gap_end"),
        (datediff("ds", lag("ds").over(window)) - 1).cast("long").alias("n_days"),
        (col("_place") - lag("_place").over(window) - 1)
        .cast("long")
        .alias("n_reported"),
    )
    return gaps.filter("n_days > 0")


def aggregate_weekly_and_monthly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each series by week (starting Monday) and month, setting ``is_complete`` if every day has a value.

    Repartition by key first: with dates scattered across partitions, partial aggregation would hold
    two groups for nearly every input row.
    """
    periods = expr(
        """inline(array(
        named_struct('grain', 'week', 'period_start', trunc(ds, 'week'), 'length', 7),
        named_struct('grain', 'month', 'period_start', trunc(ds, 'month'), 'length', day(last_day(ds)))))"""
    )
    return (
        repartition_by_keys(df, keys)
        .select(*keys, "y", periods)
        .groupBy(*keys, "grain", "period_start")
        .agg(
            count("y").alias("n_days"),
            F.sum("y").alias("y"),
            (count("y") == F.max("length")).alias("is_complete"),
        )
    )


def weekly_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resample each series to weekly means, with ``ds`` set to the Monday of each week."""
    return df.groupBy(*keys, trunc("ds", "week").alias("ds")).agg(avg("y").alias("y"))
