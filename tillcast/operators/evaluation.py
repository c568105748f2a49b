"""Join forecasts to actuals by date and compute accuracy metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, median, try_divide

from tillcast.functions import metrics
from tillcast.functions.numeric import finite_or_null, is_finite
from tillcast.operators.series import (
    calendar_range_window,
    series_extent,
    series_window,
)
from tillcast.operators.skew import (
    ROWS_PER_TASK,
    clamp_around_median,
    max_row_per_key,
    null_safe_join,
)

METRICS = ("mae", "mse", "rmse", "mape")


def join_forecast_to_actuals(
    actuals: DataFrame, forecast: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join forecast rows to the actual ``y`` by key and date, dropping rows without a finite actual."""
    return null_safe_join(
        forecast.drop("y"), actuals.filter(is_finite("y")), [*keys, "ds"]
    )


def holdout_predictions(
    forecast: DataFrame, holdout: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the forecast rows dated on or after the start of their series' holdout period."""
    start_dates = series_extent(holdout, keys).select(
        *keys, col("first_ds").alias("_start")
    )
    return null_safe_join(
        forecast, start_dates, keys, "left_semi", expr("ds >= _start")
    )


def get_latest_pre_holdout_forecasts(
    forecasts: DataFrame, holdout: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest forecast issued before the holdout start, for each holdout row and forecaster."""
    forecast_keys = [*keys, "forecaster", "ds"]
    holdout = holdout.select(
        *keys, "ds", "y", F.min("ds").over(series_window(keys)).alias("_start")
    )
    # Deduplicate republished forecasts first, so the number of issue dates bounds the join fan-out.
    deduplicated = max_row_per_key(
        forecasts.filter(is_finite("yhat")),
        [*forecast_keys, "issued_on"],
        ["forecast_id"],
    )
    candidates = null_safe_join(deduplicated, holdout, [*keys, "ds"]).filter(
        "issued_on < _start"
    )
    return max_row_per_key(candidates.drop("_start"), forecast_keys, ["issued_on"])


def evaluate(
    predictions: DataFrame, keys: Sequence[str], count_as: str = "n"
) -> DataFrame:
    """Compute the scored row count, MAE, MSE, RMSE and MAPE per key, ignoring missing actuals."""
    return (
        predictions.withColumn("y", finite_or_null("y"))
        .groupBy(*keys)
        .agg(
            count(metrics.error()).alias(count_as),
            metrics.mae(),
            metrics.mse(),
            metrics.rmse(),
            metrics.mape(),
        )
    )


def robust_metrics(
    predictions: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute per-key metrics that are robust to zero sales: bias, MAE, exact median absolute error, WAPE and sMAPE."""
    abs_errors = predictions.withColumn("_distance", F.abs(metrics.error()))
    return (
        clamp_around_median(abs_errors, keys, "_distance", rows_per_task)
        .groupBy(*keys)
        .agg(
            count("_distance").alias("n"),
            metrics.bias(),
            metrics.mae(),
            median("_distance").alias("median_ae"),
            metrics.wape(),
            metrics.smape(),
        )
    )


def with_scaled_error(
    scores: DataFrame, actuals: DataFrame, keys: Sequence[str], season_days: int = 7
) -> DataFrame:
    """Add ``mase``: ``mae`` divided by the MAE of a seasonal naive forecast with period ``season_days``."""
    naive_df = actuals.withColumn(
        "yhat", F.max("y").over(calendar_range_window(keys, -season_days, -season_days))
    )
    scales = (
        naive_df.groupBy(*keys).agg(metrics.mae()).withColumnRenamed("mae", "_scale")
    )
    return (
        null_safe_join(scores, scales, keys, "left")
        .withColumn("mase", try_divide("mae", "_scale"))
        .drop("_scale")
    )


def has_valid_interval() -> Column:
    """Return whether both prediction interval bounds are finite and the lower does not exceed the upper."""
    return (
        is_finite("yhat_lower")
        & is_finite("yhat_upper")
        & (col("yhat_lower") <= col("yhat_upper"))
    )


def distance_outside_interval() -> Column:
    """Return the distance from ``y`` to its prediction interval, or 0 if it is within the bounds (inclusive)."""
    return expr("greatest(yhat_lower - y, y - yhat_upper, 0D)")


def interval_quality(
    predictions: DataFrame, keys: Sequence[str], interval_width: float = 0.95
) -> DataFrame:
    """Compute prediction interval coverage, mean width and interval score per key.

    The score is the width plus a penalty for each miss (Gneiting and Raftery, 2007); lower is better.
    """
    width = col("yhat_upper") - col("yhat_lower")
    penalty = 200 / (100 - 100 * interval_width)
    return (
        predictions.filter(has_valid_interval())
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            expr("count_if(y < yhat_lower)").alias("n_below"),
            expr("count_if(y > yhat_upper)").alias("n_above"),
            metrics.coverage(),
            avg(width).alias("mean_width"),
            avg(width + penalty * distance_outside_interval()).alias("interval_score"),
        )
    )
