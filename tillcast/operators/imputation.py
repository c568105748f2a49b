"""Impute missing values so that each series has a regular daily frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    last,
    lead,
    median,
    when,
)

from tillcast.operators.series import time_ordered_window, series_window
from tillcast.operators.timeline import daily_grid, days_to_next_row, repeat_daily


def fill_forward(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill missing days with the last non-null value, recording its date in ``source_ds``."""
    expanding_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = df.select(
        *keys,
        "ds",
        last("y", ignorenulls=True).over(expanding_window).alias("y"),
        F.max(when(isnotnull("y"), col("ds")))
        .over(expanding_window)
        .alias("source_ds"),
    )
    is_imputed = expr("coalesce(source_ds < ds, false)").alias("imputed")
    return repeat_daily(filled, days_to_next_row(keys)).select(
        *filled.columns, is_imputed
    )


def interpolate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing days by linear interpolation between observed values."""
    observed = df.filter("y IS NOT NULL").withColumns(
        {
            "_next_y": lead("y").over(time_ordered_window(keys)),
            "_span": days_to_next_row(keys),
        }
    )
    return repeat_daily(observed, col("_span")).select(
        *keys,
        "ds",
        expr("if(days_on = 0, y, y + (_next_y - y) * days_on / _span)").alias("y"),
        expr("days_on > 0").alias("interpolated"),
    )


def fill_with_weekday_median(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing days with the weekday median, falling back to the series median.

    ``method`` records the source: 'observed', 'weekday', 'series', or 'none' for an all-null series.
    Medians are computed before the missing days are added, which avoids sorting the added rows.
    """
    window = series_window(keys)
    weekday_medians = [
        median(when(F.weekday("ds") == weekday, col("y"))).over(window)
        for weekday in range(7)
    ]
    medians = {
        "_series_median": median("y").over(window),
        "_by_weekday": array(*weekday_medians),
    }
    grid = daily_grid(df.withColumns(medians), keys, list(medians))
    grid = grid.withColumn("_weekday_median", get("_by_weekday", F.weekday("ds")))
    method = expr("""CASE WHEN y IS NOT NULL THEN 'observed'
                            WHEN _weekday_median IS NOT NULL THEN 'weekday'
                            WHEN _series_median IS NOT NULL THEN 'series'
                            ELSE 'none' END""")
    filled_y = coalesce("y", "_weekday_median", "_series_median")
    return grid.select(*keys, "ds", filled_y.alias("y"), method.alias("method"))
