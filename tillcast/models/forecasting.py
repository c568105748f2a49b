"""End-to-end additive model pipeline, from a fact table to models, forecasts and holdout metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, struct, transform

from tillcast.functions.dates import future_dates
from tillcast.models.additive import (
    DEFAULT_CONFIG,
    AdditiveConfig,
    fit_packed,
    fit_problems,
    to_model_table,
    prepare_regressor,
)
from tillcast.models.packing import prepare_days_for_fitting, pack_series
from tillcast.models.prediction import (
    COEFFICIENTS,
    COMPONENTS,
    FORECAST_COLUMNS,
    INTERVAL_WIDTH,
    normal_quantile,
    predict_at,
    regressor_effect,
)
from tillcast.operators.cleaning import DEFAULT_OUTLIER_RULE, OutlierRule
from tillcast.operators.evaluation import evaluate
from tillcast.operators.series import daily_totals
from tillcast.operators.splitting import HORIZON
from tillcast.sources.catalog import SchemaError
from tillcast.sources.scratch import materialize

# Intermediate and output column names that key columns must not collide with.
RESERVED_NAMES = frozenset(
    (*COEFFICIENTS, *COMPONENTS, *FORECAST_COLUMNS)
    + (
        "y",
        "n_lines",
        "recency",
        "q1",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        "is_history",
        "is_holdout",
    )
    + (
        "history",
        "holdout",
        "n_history",
        "status",
        "settings",
        "effects",
        "converged",
        "is_future",
    )
    + ("left_out", "interval_z")
)


def pack_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
) -> DataFrame:
    """Split, clean and pack every series of daily totals."""
    conflicting_keys = sorted(RESERVED_NAMES.intersection(key.lower() for key in keys))
    if conflicting_keys:
        raise SchemaError(
            f"Rename the key columns {', '.join(conflicting_keys)}: models and forecasts use these names."
        )
    return pack_series(prepare_days_for_fitting(totals_df, keys, horizon, rule), keys)


def fit_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    config: AdditiveConfig = DEFAULT_CONFIG,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
) -> DataFrame:
    """Split, clean, pack and fit every series of daily totals with a single shuffle."""
    return fit_packed(pack_totals(totals_df, keys, horizon, rule), config)


def predict_history_and_future(
    fitted_df: DataFrame, future_ds: Column, interval_width: float | None = None
) -> DataFrame:
    """Predict each fitted series over its history and the date array ``future_ds``. Future rows have null ``y``."""
    future_points = transform(
        future_ds,
        lambda ds: struct(ds.alias("ds"), lit(None).cast("double").alias("y")),
    )
    predictions_df = predict_at(
        fitted_df.filter("status = 'ok'"),
        concat("history", future_points),
        interval_width,
    )
    return predictions_df.withColumn("is_future", col("ds") > col("last_ds"))


def score_holdout(fitted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate each series on its holdout dates. Series without a model are retained with ``n_test`` 0."""
    predictions_df = predict_at(fitted_df, "holdout", keep_empty=True)
    return evaluate(predictions_df, [*keys, "status", "n_history"], count_as="n_test")


def forecast_with_regressors(
    daily_df: DataFrame,
    keys: Sequence[str],
    effects: dict[str, Sequence[str]],
    config: AdditiveConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit labelled daily rows with external regressors and predict their history and holdout.

    ``effects`` maps each output column to the regressors whose effects it sums. ``base`` is the
    trend plus seasonality, and ``yhat`` is ``base`` plus all effects.
    """
    regressors = [name for group in effects.values() for name in group]
    fitted_df = fit_packed(
        pack_series(
            daily_df, keys, [prepare_regressor(daily_df, name) for name in regressors]
        ),
        config,
        regressors,
    )
    predictions_df = predict_at(
        fitted_df.filter("status = 'ok'"), concat("history", "holdout")
    )
    effect_cols = [
        sum(regressor_effect(predictions_df, name) for name in group).alias(label)
        for label, group in effects.items()
    ]
    is_holdout = expr("ds > last_ds").alias("is_holdout")
    components_df = predictions_df.select(
        *keys, "ds", is_holdout, "y", col("yhat").alias("base"), *effect_cols
    )
    return components_df.withColumn(
        "yhat", sum((col(label) for label in effects), col("base"))
    )


@dataclass(frozen=True)
class ForecastRun:
    """Result of :func:`run_forecast`. All four DataFrames derive from the same materialized fit."""

    models: DataFrame
    forecast: DataFrame
    metrics: DataFrame
    problems: DataFrame


def run_forecast(
    facts_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    horizon: int = HORIZON,
    config: AdditiveConfig = DEFAULT_CONFIG,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
    interval_width: float = INTERVAL_WIDTH,
) -> ForecastRun:
    """Aggregate, split, clean, fit, forecast and evaluate every series in a fact table."""
    fitted_df = fit_totals(
        daily_totals(facts_df, keys, time_col, value_col), keys, horizon, config, rule
    )
    return build_forecast_run(
        fitted_df.withColumn("interval_z", lit(normal_quantile(interval_width))),
        keys,
        horizon,
    )


def build_forecast_run(
    fitted_df: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> ForecastRun:
    """Materialize fitted series and derive their models, forecasts and metrics. Requires an ``interval_z`` column."""
    fitted_df = materialize(fitted_df)
    forecast_df = predict_history_and_future(
        fitted_df, future_dates("last_ds", horizon)
    )
    return ForecastRun(
        models=to_model_table(fitted_df, keys, "settings", "interval_z"),
        forecast=forecast_df.select(
            *keys, "ds", "is_future", "y", "yhat", "yhat_lower", "yhat_upper"
        ),
        metrics=score_holdout(fitted_df, keys),
        problems=fit_problems(fitted_df, keys),
    )
