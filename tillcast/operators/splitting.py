"""Split each time series chronologically into training and holdout sets.

The horizon is measured in rows, not calendar days, and includes rows with null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, explode, row_number

from tillcast.functions.dates import sequence_from_one
from tillcast.operators.series import (
    time_ordered_window,
    series_window,
    ordered_unbounded_window,
)

# Default holdout size (in rows) and forecast length (in days).
HORIZON = 10


def _validate_horizon(horizon: int) -> None:
    if horizon < 0:
        raise ValueError(f"The horizon cannot be negative, got {horizon}.")


def is_held_out(keys: Sequence[str], horizon: int = HORIZON) -> Column:
    """Return a boolean column that is true for the latest ``horizon`` rows of each series.

    Rows are numbered in ascending date order so downstream time-ordered windows can reuse the sort.
    """
    _validate_horizon(horizon)
    return (
        row_number().over(time_ordered_window(keys))
        > count("*").over(ordered_unbounded_window(keys)) - horizon
    )


def with_recency(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``recency``, the row number within each series by descending date (1 is the latest)."""
    return df.withColumn(
        "recency", row_number().over(series_window(keys).orderBy(desc("ds")))
    )


def with_holdout_flag(
    df: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Add ``recency`` and ``is_holdout``, which is true for the latest ``horizon`` rows of each series."""
    _validate_horizon(horizon)
    return with_recency(df, keys).withColumn("is_holdout", col("recency") <= horizon)


def train_split(
    df: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Return all but the latest ``horizon`` rows of each series."""
    return (
        df.withColumn("is_holdout", is_held_out(keys, horizon))
        .filter("NOT is_holdout")
        .select(*df.columns)
    )


def holdout_split(
    df: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Return the latest ``horizon`` rows of each series, or all rows if the series is shorter."""
    return with_holdout_flag(df, keys, horizon).filter("is_holdout").select(*df.columns)


def rolling_origin_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int, horizon: int = HORIZON
) -> DataFrame:
    """Replicate each series per ``fold``, dropping its latest ``(fold - 1) * horizon`` rows.

    Add ``fold`` to the keys so that downstream operators treat each fold as a separate series.
    """
    replicated = with_recency(df, keys).withColumn(
        "fold", explode(sequence_from_one(num_folds))
    )
    return replicated.filter(col("recency") > (col("fold") - 1) * horizon).drop(
        "recency"
    )
