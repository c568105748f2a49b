"""Holdout evaluation, model comparison, hyperparameter tuning and backtesting jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from tillcast.functions import metrics
from tillcast.models import baselines, pooled, recurrent, selection
from tillcast.models.additive import MIN_HISTORY, to_model_table
from tillcast.models.arima import predict_arima_holdout
from tillcast.models.forecasting import fit_totals, score_holdout
from tillcast.models.kernels.additive import MIN_SIGMA
from tillcast.models.packing import pack_series
from tillcast.models.prediction import predict, predict_at
from tillcast.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillcast.models.smoothing import predict_smoothing_holdout
from tillcast.operators.diagnostics import white_noise_test
from tillcast.operators.evaluation import evaluate, holdout_predictions
from tillcast.operators.report import attach_actuals
from tillcast.operators.series import daily_totals
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON
from tillcast.operators.timeline import future_frame
from tillcast.plans.common import (
    SHIPMENTS,
    STORE_KEYS,
    read_keyed_facts,
    read_labelled_store_days,
    read_store_totals,
)
from tillcast.registry.metric_log import MetricLog
from tillcast.sources.scratch import cached, materialize
from tillcast.sources.tables import OutputDirectory, generate_batch_label


def evaluate_holdout(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit each store's additive model and score it on the holdout with MAE, MSE, RMSE and MAPE."""
    return score_holdout(
        settings.fit(read_store_totals(spark, source, table), STORE_KEYS, horizon),
        STORE_KEYS,
    )


def holdout_period_predictions(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each store's daily predictions and actual sales from the first holdout date onward.

    This is the row-level detail for :func:`evaluate_holdout`. It also includes dates with no
    reported sales within ``horizon`` days of the end of the history.
    """
    fitted = materialize(
        settings.fit(read_store_totals(spark, source, table), STORE_KEYS, horizon)
    )
    holdout = fitted.select("store", inline("holdout"))
    last_dates = fitted.filter("status = 'ok'").selectExpr("store", "last_ds AS ds")
    dates = (
        future_frame(last_dates, STORE_KEYS, horizon)
        .drop("lead_days")
        .union(holdout.drop("y"))
        .distinct()
    )
    forecast = predict(
        to_model_table(fitted, STORE_KEYS),
        holdout_predictions(dates, holdout, STORE_KEYS),
        STORE_KEYS,
    )
    return attach_actuals(forecast, holdout, STORE_KEYS).select(
        "store", "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )


def residual_autocorrelation(
    spark: SparkSession, source: str, *, table: str | None = None, max_lag: int = 14
) -> DataFrame:
    """Test each store's additive model residuals for autocorrelation that a lag model could capture.

    Results are null for a model that fits its history exactly, as its residuals are only rounding errors.
    """
    fitted = fit_totals(read_store_totals(spark, source, table), STORE_KEYS).filter(
        "status = 'ok'"
    )
    residual = when(col("sigma") > 1.001 * MIN_SIGMA, metrics.error()).otherwise(0.0)
    residuals = predict_at(fitted, "history").select("store", "ds", residual.alias("y"))
    return white_noise_test(
        repartition_by_keys(residuals, STORE_KEYS), STORE_KEYS, max_lag
    )


def evaluate_table(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    keys: Sequence[str],
    time: str,
    value: str,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and score the series of any fact table, given its key, time and value columns."""
    totals = daily_totals(
        read_keyed_facts(spark, source, table, keys, time, value), keys, "ds", "y"
    )
    return score_holdout(settings.fit(totals, keys, horizon), keys)


def evaluate_supplier_shipments(
    spark: SparkSession, source: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Fit and score a model of daily shipped quantity for each supplier (many sparse series)."""
    return evaluate_table(
        spark, source, **SHIPMENTS, horizon=horizon
    ).withColumnRenamed("l_suppkey", "supplier")


def seasonal_naive_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict each holdout day using the store's latest cleaned total for the same weekday."""
    predictions = baselines.with_seasonal_naive(
        read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
    )
    return baselines.held_out(predictions, STORE_KEYS, min_history=1).select(
        "store", "ds", "y", "source_ds", "yhat"
    )


def linear_trend_holdout(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit a linear trend to each store's history and score it on the holdout, as a baseline for other models."""
    predictions = baselines.with_straight_line(
        read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
    )
    holdout = baselines.held_out(predictions, STORE_KEYS, MIN_HISTORY)
    return evaluate(
        holdout, ["store", "n_history", "slope", "last_level"], count_as="n_test"
    )


def weekday_trend_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict each store's holdout using a linear trend with one slope and an intercept per weekday."""
    predictions = baselines.with_weekday_trend(
        read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
    )
    return baselines.held_out(predictions, STORE_KEYS, MIN_HISTORY).select(
        "store", "ds", "y", "slope", "yhat"
    )


def smoothing_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict each store's holdout using exponential smoothing with level, trend and weekday components."""
    return predict_smoothing_holdout(
        pack_series(
            read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
        ),
        STORE_KEYS,
    )


def arima_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict each store's holdout with an ARIMA model."""
    return predict_arima_holdout(
        pack_series(
            read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
        ),
        STORE_KEYS,
    )


def pooled_lag_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Train one regression across all stores on lag, rolling and calendar features, and predict every holdout.

    Writes the weights to ``pooled_model`` and the predictions to ``pooled_forecast``.
    """
    output_dir = OutputDirectory(spark, output)
    with cached(
        pooled.with_lag_features(
            read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
        )
    ) as features_df:
        model = output_dir.publish("pooled_model", pooled.fit_pooled(features_df))
        return output_dir.publish(
            "pooled_forecast",
            pooled.predict_pooled_holdout(features_df, model, STORE_KEYS),
        )


def recurrent_network_forecast(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    epochs: int = recurrent.DEFAULT_NETWORK.epochs,
    output: str | None = None,
) -> DataFrame:
    """Train one LSTM network on all stores' histories, and predict every holdout.

    Writes the network to ``recurrent_model``.
    """
    config = recurrent.NetworkConfig(epochs=epochs)
    examples = materialize(
        recurrent.build_sequence_examples(
            read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
        )
    )
    weights = recurrent.train_network(examples, STORE_KEYS, config)
    OutputDirectory(spark, output).publish(
        "recurrent_model", recurrent.network_to_dataframe(spark, weights, config)
    )
    return recurrent.predict_network_holdout(examples, weights, STORE_KEYS, config)


def compare_models_per_store(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    run: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score four model families on the same holdout and select the best for each store.

    Every candidate's metrics are appended to ``comparison_metrics``, once per ``run``.
    """
    candidate_keys = ["store", "family"]
    labelled_days = read_labelled_store_days(
        spark, source, table, horizon, settings.rule
    )
    predictions = selection.predict_holdout_by_family(
        labelled_days, STORE_KEYS, settings.config
    )
    scores = materialize(
        evaluate(predictions, candidate_keys, count_as="n_test").filter("n_test > 0")
    )
    MetricLog(OutputDirectory(spark, output).log("comparison_metrics")).log(
        scores, run or generate_batch_label("comparison"), candidate_keys
    )
    return selection.select_best_family(scores, STORE_KEYS)


def tune_additive_models(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Tune each store's trend and seasonality priors on a validation period, then score the selected model."""
    return selection.tune_priors(
        pack_series(
            read_labelled_store_days(spark, source, table, horizon), STORE_KEYS
        ),
        STORE_KEYS,
    )


def rolling_origin_backtest(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    folds: int = 5,
) -> DataFrame:
    """Backtest each store's additive model on rolling-origin folds, cleaning and refitting for each fold."""
    totals = read_store_totals(spark, source, table)
    scores = selection.backtest(
        totals, STORE_KEYS, folds, horizon, settings.config, settings.rule
    )
    return scores.select(
        "store", "fold", "n_history", "last_ds", "n_test", "mae", "rmse"
    )
