"""Feature engineering for series DataFrames. To avoid target leakage, no feature uses same-day or future values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    datediff,
    dayofyear,
    month,
    stddev_samp,
    try_divide,
    weekofyear,
)

from tillcast.functions.dates import iso_weekday
from tillcast.functions.seasonality import SEASONALITIES, fourier_terms
from tillcast.operators.series import calendar_range_window, series_window

# The previous day, and the same weekday one week, two weeks and one year earlier.
LAG_DAYS = (1, 7, 14, 364)


def with_rolling_statistics(
    df: DataFrame, keys: Sequence[str], periods: Sequence[int] = (7, 28)
) -> DataFrame:
    """Add ``mean_N``, ``n_N``, ``min_N``, ``max_N`` and ``std_N`` over the N calendar days before each row."""
    aggregations = {
        "mean": avg,
        "n": count,
        "min": F.min,
        "max": F.max,
        "std": stddev_samp,
    }
    return df.withColumns(
        {
            f"{name}_{days}": agg_func("y").over(calendar_range_window(keys, -days, -1))
            for days in periods
            for name, agg_func in aggregations.items()
        }
    )


def with_lags(
    df: DataFrame, keys: Sequence[str], lags: Sequence[int] = LAG_DAYS
) -> DataFrame:
    """Add ``lag_N``: the value exactly N calendar days earlier, or null if it is missing."""
    return df.withColumns(
        {
            f"lag_{days}": F.max("y").over(calendar_range_window(keys, -days, -days))
            for days in lags
        }
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add calendar features: ISO weekday, weekend flag, ISO week, month and day of year."""
    return df.withColumns(
        {
            "iso_weekday": iso_weekday("ds"),
            "is_weekend": iso_weekday("ds") >= 6,
            "iso_week": weekofyear("ds"),
            "month_no": month("ds"),
            "day_of_year": dayofyear("ds"),
        }
    )


def with_design_terms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the time ``t``, scaled to [0, 1] per series, and an array of Fourier terms for each seasonality.

    Single-row series cannot be scaled and are dropped.
    """
    first_ds = F.min("ds").over(series_window(keys))
    last_ds = F.max("ds").over(series_window(keys))
    scaled = df.withColumn(
        "t", try_divide(datediff("ds", first_ds), datediff(last_ds, first_ds))
    )
    fourier_cols = {
        season.name: fourier_terms("unix_date(ds)", season.period, season.order)
        for season in SEASONALITIES
    }
    return scaled.filter("t IS NOT NULL").withColumns(fourier_cols)
