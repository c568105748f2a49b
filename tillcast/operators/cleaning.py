"""Drop missing values and handle outliers using per-series interquartile range (IQR) fences."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
)

from tillcast.functions.numeric import is_finite
from tillcast.operators.series import series_window
from tillcast.operators.skew import ROWS_PER_TASK, null_safe_join, salted_join
from tillcast.operators.splitting import HORIZON, is_held_out
from tillcast.sources.scratch import materialize


@dataclass(frozen=True)
class OutlierRule:
    """IQR outlier rule that keeps values where ``lower < y <= q3 + k * (q3 - q1)``.

    The lower limit is a fixed value because a day without positive sales means a closed store or
    a booking error, not low demand. If ``relative_error`` is above 0, the quartiles are approximated
    to within that rank error using a bounded-size quantile sketch.
    """

    k: float = 1.5
    lower: float = 0.0
    relative_error: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.relative_error < 1:
            raise ValueError(
                f"The relative error must be at least 0 and below 1, got {self.relative_error}."
            )


DEFAULT_OUTLIER_RULE = OutlierRule()


def _quartile_array(value_col: str, relative_error: float) -> Column:
    """Compute Q1 and Q3 as an array, so that they share one aggregation buffer and one sort."""
    if relative_error == 0:
        return expr(
            f"percentile_disc(array(0.25D, 0.75D)) WITHIN GROUP (ORDER BY `{value_col}`)"
        )
    # Merging sketches from many tasks loses accuracy, so use a higher accuracy than requested.
    return percentile_approx(value_col, [0.25, 0.75], math.ceil(4 / relative_error))


def _unpack_quartiles(df: DataFrame) -> DataFrame:
    return df.withColumns({"q1": get("_pair", 0), "q3": get("_pair", 1)}).drop("_pair")


def compute_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    relative_error: float = 0.0,
    value_col: str = "y",
) -> DataFrame:
    """Compute the non-null count ``n`` and the quartiles ``q1``, ``q3`` (ranks ceil(n/4), ceil(3n/4)) per key."""
    quartiles = _quartile_array(value_col, relative_error).alias("_pair")
    return _unpack_quartiles(
        df.groupBy(*keys).agg(count(value_col).alias("n"), quartiles)
    )


def outlier_fences(
    df: DataFrame, rule: OutlierRule = DEFAULT_OUTLIER_RULE
) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to rows that have ``q1`` and ``q3``."""
    iqr = col("q3") - col("q1")
    return df.withColumns(
        {
            "iqr": iqr,
            "lower_fence": lit(float(rule.lower)),
            "upper_fence": col("q3") + rule.k * iqr,
        }
    )


def with_fences(
    df: DataFrame,
    keys: Sequence[str],
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
    value_col: str = "y",
) -> DataFrame:
    """Add per-series quartiles and fences to every row of a series frame, using a window to avoid a join."""
    quartiles = _quartile_array(value_col, rule.relative_error).over(
        series_window(keys)
    )
    return outlier_fences(_unpack_quartiles(df.withColumn("_pair", quartiles)), rule)


def within_fences() -> Column:
    """Return whether ``y`` is above the lower fence and at or below the upper fence."""
    return expr("y > lower_fence AND y <= upper_fence")


def drop_missing(df: DataFrame, columns: Sequence[str] = ("y",)) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null or NaN."""
    return df.dropna(subset=list(columns))


def remove_outliers(
    df: DataFrame, keys: Sequence[str], fences: DataFrame | None = None
) -> DataFrame:
    """Keep the rows within ``fences`` (one row per key), computing the fences per series if none are given."""
    if fences is None:
        df_with_fences = with_fences(df, keys)
    else:
        df_with_fences = null_safe_join(
            df, fences.select(*keys, "lower_fence", "upper_fence"), keys
        )
    return df_with_fences.filter(within_fences()).select(*df.columns)


def summarize_fences(
    df: DataFrame, keys: Sequence[str], rule: OutlierRule = DEFAULT_OUTLIER_RULE
) -> DataFrame:
    """Return one row per series with its non-null count ``n``, quartiles, fences and inlier count ``n_kept``."""
    fence_cols = [
        first(name).alias(name)
        for name in ("q1", "q3", "iqr", "lower_fence", "upper_fence")
    ]
    return (
        with_fences(df, keys, rule)
        .groupBy(*keys)
        .agg(
            count("y").alias("n"),
            *fence_cols,
            count_if(within_fences()).alias("n_kept"),
        )
    )


def winsorize(
    df: DataFrame, keys: Sequence[str], rule: OutlierRule = DEFAULT_OUTLIER_RULE
) -> DataFrame:
    """Clip non-missing values to the fences, recording the original in ``y_raw`` and the side in ``capped``."""
    return (
        with_fences(drop_missing(df), keys, rule)
        .withColumns(
            {"y_raw": col("y"), "y": greatest("lower_fence", least("y", "upper_fence"))}
        )
        .withColumn(
            "capped",
            expr(
                "CASE WHEN y < y_raw THEN 'high' WHEN y > y_raw THEN 'low' ELSE 'no' END"
            ),
        )
        .select(*keys, "ds", "y_raw", "y", "capped")
    )


def label_days(
    df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
) -> DataFrame:
    """Split and clean every series in one shuffle, marking its rows instead of removing them.

    ``is_holdout`` marks the newest ``horizon`` rows, which are never cleaned and never inform the
    fences. ``is_history`` marks the older rows that pass cleaning: these are what models learn from.
    """
    training_value = when(~col("is_holdout") & is_finite("y"), col("y"))
    split_df = df.withColumn("is_holdout", is_held_out(keys, horizon)).withColumn(
        "_training_y", training_value
    )
    is_history = isnotnull("_training_y") & within_fences()
    return with_fences(split_df, keys, rule, "_training_y").select(
        *df.columns,
        "lower_fence",
        "upper_fence",
        "is_holdout",
        is_history.alias("is_history"),
    )


def training_history(
    df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
) -> DataFrame:
    """Return a series frame of the rows that :func:`label_days` flags as history."""
    return (
        label_days(df, keys, horizon, rule)
        .filter("is_history")
        .select(*keys, "ds", "y")
    )


def get_rejected_days(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the training rows of :func:`label_days` that fail cleaning, with the rejection ``reason``."""
    reason = (
        when(~is_finite("y"), "missing")
        .when(expr("y <= lower_fence"), "not_positive")
        .otherwise("too_high")
    )
    rejected = days.filter("NOT is_holdout AND NOT is_history")
    return rejected.select(*keys, "ds", "y", "upper_fence", reason.alias("reason"))


def count_fact_outliers(
    facts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    relative_error: float,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Approximate the quartiles of raw fact rows per key and count those above the upper fence as ``n_above``.

    Unlike a series, a group of fact rows is unbounded in size. The fences are materialized first because
    quantile sketches are non-deterministic and the count must match the reported fence.
    """
    if relative_error <= 0:
        raise ValueError("Groups of raw lines need a positive relative error.")
    facts = facts.filter(is_finite(value_col))
    fences = materialize(
        outlier_fences(compute_quartiles(facts, keys, relative_error, value_col))
    )
    value_counts = facts.groupBy(*keys, value_col).count()
    outlier_count = when(col(value_col) > col("upper_fence"), col("count")).otherwise(0)
    return (
        salted_join(
            value_counts,
            fences,
            keys,
            salt_by=value_col,
            rows_per_task=rows_per_task,
            sizes=fences,
        )
        .groupBy(*keys, "n", "q1", "q3", "upper_fence")
        .agg(F.sum(outlier_count).alias("n_above"))
    )
