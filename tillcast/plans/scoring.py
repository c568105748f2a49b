"""Batch scoring and inspection jobs for stored models. These jobs do not fit models or run Python on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from tillcast.functions.dates import future_dates
from tillcast.functions.numeric import safe_ratio
from tillcast.models.inspection import score_since_training, extract_trend_changes
from tillcast.models.prediction import (
    COMPONENTS,
    prediction_interval,
    predict_at,
    score,
    scoring_dates,
)
from tillcast.operators.pruning import value_range
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON
from tillcast.plans.common import STORE_KEYS, read_deployed_endpoints, read_store_totals
from tillcast.registry.deployments import unservable_endpoints
from tillcast.registry.metric_log import run_values
from tillcast.registry.versions import get_latest_usable_models, get_latest_versions
from tillcast.sources.inputs import REGISTRY, RUN_METRICS
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory


def _read_models_to_score(spark: SparkSession, source: str) -> DataFrame:
    return repartition_by_keys(
        get_latest_usable_models(REGISTRY.read(spark, source)), ["run_id"]
    )


def score_latest_models(
    spark: SparkSession,
    source: str,
    *,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Predict the history dates and the next ``horizon`` days using the latest version of each model.

    Writes ``predictions``. Models whose latest version cannot be loaded are written to ``unusable_models``.
    """
    output_dir = OutputDirectory(spark, output)
    version = col("version_no").alias("version")
    latest_versions = materialize(
        repartition_by_keys(
            get_latest_versions(REGISTRY.read(spark, source)), ["run_id"]
        )
    )
    output_dir.publish(
        "unusable_models",
        latest_versions.filter("NOT usable").select("name", version, "run_id"),
    )
    return output_dir.publish(
        "predictions",
        score(latest_versions.filter("usable"), ["name", version, "store"], horizon),
    )


def score_deployed_versions(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Predict the next ``horizon`` days for each endpoint using its pinned model version.

    Writes ``deployed_predictions``. Endpoints whose model cannot be loaded are written to ``unservable_endpoints``.
    ``registry`` optionally specifies a registry table outside the source.
    """
    output_dir = OutputDirectory(spark, output)
    endpoints = materialize(
        read_deployed_endpoints(spark, source, registry).drop("history_ds")
    )
    output_dir.publish("unservable_endpoints", unservable_endpoints(endpoints))
    predictions = score(
        endpoints.filter("has_model"),
        ["endpoint", "name", "version"],
        horizon,
        include_history=False,
    )
    return output_dir.publish("deployed_predictions", predictions)


def forecast_components(
    spark: SparkSession, source: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Decompose the latest models' predictions into trend and yearly, weekly and daily seasonality."""
    return predict_at(
        _read_models_to_score(spark, source), scoring_dates(horizon)
    ).select("name", "ds", *COMPONENTS, "yhat")


def long_horizon_intervals(
    spark: SparkSession, source: str, *, horizon: int = 90
) -> DataFrame:
    """Forecast a long horizon using the latest models, with 80% and 95% intervals that widen with lead time."""
    bounds = [
        bound.alias(f"{side}_{percent}")
        for percent in (80, 95)
        for side, bound in zip(("lower", "upper"), prediction_interval(percent / 100))
    ]
    forecast = predict_at(
        _read_models_to_score(spark, source), future_dates("last_ds", horizon)
    )
    return forecast.select(
        "name", "ds", datediff("ds", "last_ds").alias("lead_days"), "yhat", *bounds
    )


def stored_trend_changes(
    spark: SparkSession, source: str, *, min_delta: float = 0.01
) -> DataFrame:
    """Return the trend changepoints of each store's latest model, with the daily slope before and after."""
    changepoints = extract_trend_changes(
        get_latest_usable_models(REGISTRY.read(spark, source)), min_delta
    )
    return changepoints.select(
        "name", "pos", "store", "change_ds", "slope_before", "slope_after"
    )


def validate_models_on_new_data(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Evaluate the latest models on post-training sales and compare with their logged RMSE to detect drift.

    The ledger scan is limited to dates after the earliest training end date across models.
    """
    models = materialize(
        get_latest_usable_models(REGISTRY.read(spark, source)).drop("history_ds")
    )
    totals = read_store_totals(spark, source, table).filter(
        col("ds") > value_range(models, "last_ds")[0]
    )
    metrics = score_since_training(
        models, totals, STORE_KEYS, ["name", "version_no", "store", "run_id"]
    )
    logged_metrics = run_values(RUN_METRICS.read(spark, source)).selectExpr(
        "run_id", "rmse AS logged_rmse"
    )
    return metrics.join(logged_metrics, "run_id", "left").select(
        "name",
        col("version_no").alias("version"),
        "store",
        "n",
        "mae",
        "rmse",
        "coverage",
        "logged_rmse",
        safe_ratio("rmse", "logged_rmse").alias("rmse_ratio"),
    )
