"""Additive model fitting and forecasting jobs: per store, per department, chain-wide, hourly and weekly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from tillcast.functions.dates import future_dates
from tillcast.functions.seasonality import SEASONALITIES
from tillcast.models.additive import (
    AdditiveConfig,
    fit_packed,
    fit_problems,
    to_model_table,
)
from tillcast.models.baselines import forecast_linear, fit_linear
from tillcast.models.forecasting import (
    ForecastRun,
    build_forecast_run,
    forecast_with_regressors,
    predict_history_and_future,
)
from tillcast.models.hourly import forecast_hourly
from tillcast.models.packing import (
    label_all_as_history,
    prepare_days_for_fitting,
    pack_series,
)
from tillcast.models.prediction import predict_at
from tillcast.models.selection import forecast_with_best_family
from tillcast.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillcast.operators.series import (
    daily_totals,
    select_series,
    point_in_time_totals,
    series_window,
)
from tillcast.operators.splitting import HORIZON
from tillcast.operators.timeline import weekly_means
from tillcast.plans.common import (
    PREDICTION_COLUMNS,
    SHIPMENTS,
    STORE_KEYS,
    read_keyed_facts,
    read_labelled_store_days,
    read_store_history,
    read_store_hourly_totals,
    read_store_totals,
    with_store_events,
)
from tillcast.sources.inputs import LEDGER, LOADED_SALES
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import (
    OutputDirectory,
    partition_by_day,
    generate_batch_label,
)

# Settings for short-term planning: weekly seasonality only, 80% intervals, and wide fences that flag few outliers.
SHORT_TERM = ModelSettings(
    interval_width=0.8, yearly=False, daily=False, fence_factor=3.0
)

# Default weekly forecast issue dates for a backfill.
ISSUE_DATES = ("2024-06-03", "2024-06-10", "2024-06-17", "2024-06-24")


def fit_additive_models(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit a trend with yearly, weekly and daily seasonality to each store, and return one row per model.

    Writes ``models``, and ``fit_problems`` for stores with insufficient history and fits that did not converge.
    """
    output_dir = OutputDirectory(spark, output)
    fitted = materialize(
        settings.fit(read_store_totals(spark, source, table), STORE_KEYS, horizon)
    )
    output_dir.publish("fit_problems", fit_problems(fitted, STORE_KEYS))
    metadata_cols = ["settings", "interval_z"]
    return output_dir.publish(
        "models", to_model_table(fitted, STORE_KEYS, *metadata_cols)
    ).drop(*metadata_cols)


def forecast_all_stores(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit a model per store and predict its history and the next ``horizon`` days, with 95% intervals by default.

    Writes ``models``, ``forecast`` and ``fit_problems``; a rerun overwrites them.
    """
    run = build_forecast_run(
        settings.fit(read_store_totals(spark, source, table), STORE_KEYS, horizon),
        STORE_KEYS,
        horizon,
    )
    return _publish(run, OutputDirectory(spark, output))


def forecast_with_settings(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = 14,
    settings: ModelSettings = SHORT_TERM,
    output: str | None = None,
) -> DataFrame:
    """Forecast each store with the given settings, including the trend and each enabled seasonal component.

    Writes ``models`` (including their settings), ``forecast`` and ``fit_problems``; a rerun overwrites them.
    """
    output_dir = OutputDirectory(spark, output)
    fitted = materialize(
        settings.fit(read_store_totals(spark, source, table), STORE_KEYS, horizon)
    )
    output_dir.publish("fit_problems", fit_problems(fitted, STORE_KEYS))
    output_dir.publish(
        "models", to_model_table(fitted, STORE_KEYS, "settings", "interval_z")
    )
    seasonal_cols = [
        seasonality.name
        for seasonality in SEASONALITIES
        if getattr(settings, seasonality.name)
    ]
    forecast = predict_history_and_future(fitted, future_dates("last_ds", horizon))
    return output_dir.publish(
        "forecast",
        forecast.select(
            "store", "ds", "y", "trend", *seasonal_cols, *PREDICTION_COLUMNS
        ),
    )


def forecast_table(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    keys: Sequence[str],
    time: str,
    value: str,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Forecast the series of any fact table, given its key, time and value columns.

    Writes ``models``, ``forecast``, ``holdout_metrics`` and ``fit_problems``; a rerun overwrites them.
    """
    output_dir = OutputDirectory(spark, output)
    totals = daily_totals(
        read_keyed_facts(spark, source, table, keys, time, value), keys, "ds", "y"
    )
    run = build_forecast_run(settings.fit(totals, keys, horizon), keys, horizon)
    output_dir.publish("holdout_metrics", run.metrics)
    return _publish(run, output_dir)


def forecast_supplier_shipments(
    spark: SparkSession,
    source: str,
    *,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Forecast each supplier's shipped quantity on days with shipments (many sparse series)."""
    forecast = forecast_table(
        spark, source, **SHIPMENTS, horizon=horizon, output=output
    )
    return forecast.withColumnRenamed("l_suppkey", "supplier")


def _publish(run: ForecastRun, output_dir: OutputDirectory) -> DataFrame:
    output_dir.publish("fit_problems", run.problems)
    output_dir.publish("models", run.models)
    return output_dir.publish("forecast", run.forecast)


def forecast_single_store(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    store: int = 1,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict one store's history and the next ``horizon`` days, with components and prediction intervals."""
    fitted = settings.fit(
        select_series(read_store_totals(spark, source, table), store=store),
        STORE_KEYS,
        horizon,
    )
    forecast = predict_history_and_future(fitted, future_dates("last_ds", horizon))
    return forecast.select(
        "ds", "y", "trend", "yearly", "weekly", "daily", *PREDICTION_COLUMNS
    )


def forecast_next_days(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the production forecast: fit without a holdout and predict the days after each store's latest date.

    Writes ``next_days``; a rerun overwrites it.
    """
    labelled_days = read_labelled_store_days(spark, source, table, 0, settings.rule)
    labelled_days = labelled_days.withColumn(
        "newest_ds", F.max("ds").over(series_window(STORE_KEYS))
    )
    fitted = settings.fit_packed(
        pack_series(labelled_days, ["store", "newest_ds"]), horizon
    ).filter("status = 'ok'")
    forecast = predict_at(fitted, future_dates("newest_ds", horizon)).select(
        "store",
        "ds",
        datediff("ds", "newest_ds").alias("lead_days"),
        "n_history",
        *PREDICTION_COLUMNS,
    )
    return OutputDirectory(spark, output).publish("next_days", forecast)


def backfill_forecast_issues(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    issues: Sequence[str] = ISSUE_DATES,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Backfill a point-in-time forecast for each date in ``issues``, using only the sales loaded by then.

    All issue dates share one scan of the ledger. Results are written to ``forecast_issues``; rerunning
    an issue date overwrites only that date's partition.
    """
    issue_dates = sorted({date.fromisoformat(str(issue)) for issue in issues})
    keys = ["store", "issued_on"]
    sales = LOADED_SALES.read(spark, source, table).filter("store IS NOT NULL")
    totals = point_in_time_totals(
        sales.withColumnsRenamed({"date": "ds", "sales": "y"}), STORE_KEYS, issue_dates
    )
    fitted = settings.fit(totals, keys, 0).filter("status = 'ok'")
    fitted = fitted.withColumn(
        "history_total", expr("aggregate(history.y, 0D, (total, y) -> total + y)")
    )
    forecast = predict_at(fitted, future_dates("issued_on", horizon))
    forecast = forecast.select(
        *keys, "ds", "n_history", "last_ds", "history_total", *PREDICTION_COLUMNS
    )
    forecast_issues = OutputDirectory(spark, output).partitioned(
        "forecast_issues", partition_by_day("issued_on")
    )
    forecast_issues.replace_parts(
        [str(issue) for issue in issue_dates],
        forecast,
        generate_batch_label("backfill"),
    )
    return forecast_issues.read().filter(col("issued_on").isin(issue_dates))


def best_family_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict the days after each store's latest date with the model family that scored best on its holdout."""
    return forecast_with_best_family(
        read_store_totals(spark, source, table), STORE_KEYS, horizon
    )


def linear_trend_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Extrapolate each store's linear trend with 95% intervals, as a fallback that needs no Python UDFs.

    Writes the models to ``linear_models`` in the standard format for model registration and serving.
    """
    models = fit_linear(read_store_history(spark, source, table, horizon), STORE_KEYS)
    return forecast_linear(
        OutputDirectory(spark, output).publish("linear_models", models),
        STORE_KEYS,
        horizon,
    )


def department_forecasts(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one model per store and department, and predict its holdout. A null department forms its own group."""
    keys = ("store", "dept")
    sales = (
        LEDGER.only("date", *keys, "sales")
        .read(spark, source, table)
        .filter("store IS NOT NULL")
    )
    fitted = settings.fit(daily_totals(sales, keys, "date", "sales"), keys, horizon)
    return predict_at(fitted.filter("status = 'ok'"), "holdout").select(
        *keys, "ds", "n_history", "y", *PREDICTION_COLUMNS
    )


def chain_total_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the chain as one series. Invalid daily store totals are skipped so they don't invalidate the sum."""
    fitted = settings.fit(
        daily_totals(read_store_totals(spark, source, table), (), "ds", "y"),
        (),
        horizon,
    )
    return predict_history_and_future(fitted, future_dates("last_ds", horizon)).select(
        "ds", "y", *PREDICTION_COLUMNS
    )


def hourly_forecast(
    spark: SparkSession, source: str, *, hours: int = 24 * HORIZON
) -> DataFrame:
    """Forecast each store's hourly sales from its receipts, with daily and weekly seasonality."""
    forecast = forecast_hourly(
        read_store_hourly_totals(spark, source).withColumnRenamed("hour_start", "ds"),
        STORE_KEYS,
        hours,
    )
    return forecast.select(
        "store", col("ds").alias("hour_start"), "y", *PREDICTION_COLUMNS
    )


def weekly_forecast(
    spark: SparkSession, source: str, *, table: str | None = None, weeks: int = 10
) -> DataFrame:
    """Forecast each store's mean sales per trading day for the next ``weeks`` weeks, from its weekly means."""
    means = weekly_means(
        read_labelled_store_days(spark, source, table).filter("is_history"), STORE_KEYS
    )
    fitted = fit_packed(
        pack_series(label_all_as_history(means), STORE_KEYS),
        AdditiveConfig(weekly=0, daily=0),
    )
    forecast = predict_history_and_future(
        fitted, future_dates("last_ds", weeks, step=7)
    )
    return forecast.select("store", col("ds").alias("week_start"), "y", "yhat")


def holiday_promotion_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit each store's model with holiday and promotion regressors, and predict its history and holdout.

    Each holiday's effect is the sum of a shared term and a holiday-specific term, so a holiday
    unseen in training still gets the shared effect.
    """
    totals = with_store_events(spark, source, read_store_totals(spark, source, table))
    regressors_by_effect = {
        "holiday_effect": ["is_holiday", "holiday"],
        "promo_effect": ["discount"],
    }
    labelled_days = prepare_days_for_fitting(totals, STORE_KEYS, horizon, settings.rule)
    return forecast_with_regressors(
        labelled_days, STORE_KEYS, regressors_by_effect, settings.config
    )
