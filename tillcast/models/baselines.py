"""Baseline models for benchmarking, fitted with built-in Spark aggregates.

The ``with_`` functions take labelled daily rows, fit on those marked as history and add a
prediction to every row. They can be chained on one DataFrame without an additional shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    try_divide,
    unix_date,
    weekday,
)

from tillcast.functions.dates import future_dates
from tillcast.functions.numeric import is_finite
from tillcast.models.prediction import (
    INTERVAL_WIDTH,
    select_forecast_columns,
    normal_quantile,
    predict_at,
)
from tillcast.operators.series import series_window

_HISTORY_DAY_EXPR = "if(is_history, unix_date(ds), NULL)"
_HISTORY_VALUE_EXPR = "if(is_history, y, NULL)"


def with_seasonal_naive(
    days: DataFrame, keys: Sequence[str], name: str = "yhat"
) -> DataFrame:
    """Predict the latest history value for the same weekday, falling back to the latest overall; add ``source_ds``."""
    latest = expr(f"max_by(struct(ds, y), {_HISTORY_DAY_EXPR})")
    source = coalesce(
        latest.over(series_window([*keys, weekday("ds")])), col("_latest")
    )
    return (
        days.withColumn("_latest", latest.over(series_window(keys)))
        .withColumn("_latest", source)
        .withColumns({"source_ds": col("_latest.ds"), name: col("_latest.y")})
        .drop("_latest")
    )


def with_straight_line(
    days: DataFrame, keys: Sequence[str], name: str = "yhat"
) -> DataFrame:
    """Predict with a least-squares linear trend fitted to the history; add its daily ``slope`` and ``last_level``."""
    slope, mean_day, mean_y, last_day = (
        expr(agg_expr).over(series_window(keys))
        for agg_expr in (
            f"regr_slope({_HISTORY_VALUE_EXPR}, {_HISTORY_DAY_EXPR})",
            f"avg({_HISTORY_DAY_EXPR})",
            f"avg({_HISTORY_VALUE_EXPR})",
            f"max({_HISTORY_DAY_EXPR})",
        )
    )
    return days.withColumns(
        {
            "slope": slope,
            "last_level": mean_y + slope * (last_day - mean_day),
            name: mean_y + slope * (unix_date("ds") - mean_day),
        }
    )


def with_weekday_trend(
    days: DataFrame, keys: Sequence[str], name: str = "yhat"
) -> DataFrame:
    """Predict with a shared least-squares ``slope`` and a separate intercept for each weekday.

    Weekdays missing from the history fall back to the overall history level.
    """
    key_window = series_window(keys)
    weekday_window = series_window([*keys, "_weekday"])
    mean_day = avg(expr(_HISTORY_DAY_EXPR))
    mean_y = avg(expr(_HISTORY_VALUE_EXPR))
    with_means_df = days.withColumn("_weekday", weekday("ds")).withColumns(
        {
            "_mean_day": mean_day.over(weekday_window),
            "_mean_y": mean_y.over(weekday_window),
        }
    )
    dx = expr(f"{_HISTORY_DAY_EXPR} - _mean_day")
    dy = expr(f"{_HISTORY_VALUE_EXPR} - _mean_y")
    slope = coalesce(
        try_divide(F.sum(dx * dy).over(key_window), F.sum(dx * dx).over(key_window)),
        lit(0.0),
    )
    level = coalesce("_mean_y", mean_y.over(key_window))
    centre_day = coalesce("_mean_day", mean_day.over(key_window))
    predictions_df = with_means_df.withColumns(
        {"slope": slope, name: level + slope * (unix_date("ds") - centre_day)}
    )
    return predictions_df.drop("_weekday", "_mean_day", "_mean_y")


def held_out(days: DataFrame, keys: Sequence[str], min_history: int) -> DataFrame:
    """Return the holdout rows of series with at least ``min_history`` history rows, adding ``n_history``."""
    counted_df = days.withColumn(
        "n_history", count_if("is_history").over(series_window(keys))
    )
    return counted_df.filter(col("is_holdout") & (col("n_history") >= min_history))


def fit_linear(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares line to each series, in the model schema used for prediction and registration."""
    stats_df = (
        series_df.filter(is_finite("y"))
        .groupBy(*keys)
        .agg(
            count("ds").alias("n_history"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            sort_array(collect_list("ds")).alias("history_ds"),
            *[
                expr(f"regr_{stat}(y, unix_date(ds))").alias(stat)
                for stat in ("slope", "avgx", "avgy", "syy", "sxy")
            ],
        )
    )
    return stats_df.filter("first_ds < last_ds").selectExpr(
        *[f"`{key}`" for key in keys],
        "n_history",
        "first_ds",
        "last_ds",
        "1D AS y_scale",
        "slope * datediff(last_ds, first_ds) AS k",
        "avgy + slope * (unix_date(first_ds) - avgx) AS m",
        "sqrt(greatest(syy - slope * sxy, 0) / greatest(n_history - 2, 1)) AS sigma",
        *[
            f"array_repeat(0D, 0) AS {name}"
            for name in ("changepoints", "deltas", "yearly", "weekly", "daily")
        ],
        "history_ds",
    )


def _student_t_quantile(width: float, degrees_of_freedom: Column) -> Column:
    """Approximate the Student's t quantile from the normal quantile using Fisher's expansion."""
    z = normal_quantile(width)
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    return sum(
        (
            term / F.pow(degrees_of_freedom, power)
            for power, term in enumerate(terms, 1)
        ),
        lit(z),
    )


def forecast_linear(
    models_df: DataFrame,
    keys: Sequence[str],
    periods: int,
    width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Forecast ``periods`` days from :func:`fit_linear` models, with OLS prediction intervals.

    The intervals include parameter uncertainty, so they widen with the horizon. Bounds are null
    for series with only two observations, where the residual variance cannot be estimated.
    """
    with_stats_df = models_df.withColumn(
        "_mean",
        expr("aggregate(history_ds, 0D, (sum, d) -> sum + unix_date(d)) / n_history"),
    )
    with_stats_df = with_stats_df.withColumn(
        "_sxx",
        expr("aggregate(history_ds, 0D, (s, d) -> s + pow(unix_date(d) - _mean, 2))"),
    )
    std_error = expr(
        "sigma * sqrt(1 + 1 / n_history + pow(unix_date(ds) - _mean, 2) / _sxx)"
    )
    margin = _student_t_quantile(width, expr("nullif(n_history - 2, 0)")) * std_error
    predictions_df = predict_at(with_stats_df, future_dates("last_ds", periods))
    bounds = {"yhat_lower": col("yhat") - margin, "yhat_upper": col("yhat") + margin}
    return select_forecast_columns(predictions_df.withColumns(bounds), keys)
