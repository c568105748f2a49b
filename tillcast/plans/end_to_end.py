"""End-to-end pipelines from a fact table to served predictions, each run as one resumable job.

Rerunning a job with the same ``output`` resumes an interrupted run and skips its completed stages. If the
previous run finished, the job trains and deploys new model versions. A named ``run`` executes at most once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, inline

from tillcast.models.forecasting import pack_totals
from tillcast.models.packing import prepare_days_for_fitting, last_history_date
from tillcast.models.prediction import score
from tillcast.models.selection import fit_best_family
from tillcast.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillcast.operators.report import REPORT_DAYS, attach_actuals
from tillcast.operators.series import daily_totals
from tillcast.operators.skew import salted_join
from tillcast.operators.splitting import HORIZON
from tillcast.plans import lifecycle, scoring
from tillcast.plans.common import (
    MODEL_NAME,
    PREDICTION_COLUMNS,
    SHIPMENTS,
    STORE_KEYS,
    read_keyed_facts,
    read_store_totals,
)
from tillcast.registry.deployments import (
    VERSION_KEY,
    apply_rollout,
    endpoint_models,
    rollout_of_latest,
)
from tillcast.registry.metric_log import run_values
from tillcast.registry.training import TrainingRun
from tillcast.serving.calls import predict_json_responses, route_calls
from tillcast.serving.documents import decode_predictions, encode_history
from tillcast.sources.inputs import DEPLOYMENTS, REGISTRY
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory, JobRun


def ledger_to_report(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    model: str = MODEL_NAME,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    run: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train, evaluate, register and deploy each store's model, then build a report from its JSON response.

    Each stage writes a table to ``output``: ``series``, ``fitted_series``, ``run_metrics``,
    ``model_registry``, ``fit_problems``, ``deployments``, ``requests``, ``responses`` and ``report``.
    """
    training = TrainingRun(
        OutputDirectory(spark, output), model, STORE_KEYS, "flow", run
    )
    series, responses = _train_and_serve(
        training, read_store_totals(spark, source, table), horizon, settings
    )
    report = training.stage("report", lambda: _build_report(responses, series))
    training.finish()
    return report


def serve_table(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    keys: Sequence[str],
    time: str,
    value: str,
    model: str,
    nullable_keys: Sequence[str] = (),
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    run: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Register, deploy and call a model for each series in a fact table, and return the decoded predictions.

    Writes the same tables as :func:`ledger_to_report`, except ``report``. Null is a valid key value in
    ``nullable_keys``; rows with a null in any other key are dropped.
    """
    training = TrainingRun(OutputDirectory(spark, output), model, keys, "flow", run)
    totals = daily_totals(
        read_keyed_facts(spark, source, table, keys, time, value, nullable_keys),
        keys,
        "ds",
        "y",
    )
    series, responses = _train_and_serve(training, totals, horizon, settings)
    training.finish()
    predictions = decode_predictions(responses.select(*keys, *VERSION_KEY, "response"))
    with_actuals = attach_actuals(
        predictions, series.select(*keys, inline("history")), keys
    )
    return with_actuals.select(*keys, *VERSION_KEY, "ds", "y", *PREDICTION_COLUMNS)


def serve_shipment_forecasts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Serve forecasts of shipped quantity, using supplier and return flag as a composite key."""
    table_options = SHIPMENTS | {
        "keys": ("l_suppkey", "l_returnflag"),
        "nullable_keys": ("l_returnflag",),
    }
    predictions = serve_table(
        spark, source, **table_options, model="chain.logistics.shipments", output=output
    )
    return predictions.withColumnsRenamed(
        {"l_suppkey": "supplier", "l_returnflag": "return_flag"}
    )


def serve_best_family(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    model: str = MODEL_NAME,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    run: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Register and deploy each store's best model across families, then predict using only the persisted tables.

    Writes the training run tables, ``deployments`` and ``predictions``. Stores with too little history
    for model selection are listed in ``fit_problems``.
    """
    training = TrainingRun(
        OutputDirectory(spark, output), model, STORE_KEYS, "contest", run
    )
    labelled_days = prepare_days_for_fitting(
        read_store_totals(spark, source, table), STORE_KEYS, horizon, settings.rule
    )
    training.register(
        lambda: settings.stamp(
            fit_best_family(labelled_days, STORE_KEYS, settings.config), horizon
        )
    )
    deployments = training.stage("deployments", lambda: _deploy(training))

    def build_predictions() -> DataFrame:
        models = (
            endpoint_models(deployments, training.registry.versions())
            .filter("has_model")
            .drop("history_ds")
        )
        models_with_rmse = models.join(
            run_values(training.metric_log.entries()).select("run_id", "rmse"), "run_id"
        )
        forecast = score(
            models_with_rmse,
            ["store", "version", "family", "rmse"],
            horizon,
            include_history=False,
        )
        return forecast.selectExpr(
            "store",
            "ds",
            "int(version) AS version",
            "family",
            "rmse",
            *PREDICTION_COLUMNS,
        )

    predictions = training.stage("predictions", build_predictions)
    training.finish()
    return predictions


def train_deploy_score(
    spark: SparkSession,
    source: str,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
    run: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the training, deployment and scoring jobs in order, sharing state only through persisted tables.

    Each prediction includes its ``store`` and a ``retrained`` flag that is true if this run trained its model.
    """
    job_run = JobRun(OutputDirectory(spark, output), "cycle", run)
    output_path = job_run.output.location
    new_versions = lifecycle.train_and_register(
        spark, source, settings=settings, run=job_run.name, output=output_path
    )
    lifecycle.deploy_latest_versions(spark, source, output=output_path)
    predictions = scoring.score_deployed_versions(
        spark, output_path, output=output_path
    )
    job_run.finish()
    versions = REGISTRY.read(spark, output_path).join(
        new_versions.selectExpr("run_id", "true AS retrained"), "run_id", "left"
    )
    enriched = salted_join(
        predictions,
        versions.select(*VERSION_KEY, "store", "retrained"),
        VERSION_KEY,
        "endpoint",
    )
    return enriched.fillna({"retrained": False}).select(
        "endpoint",
        *VERSION_KEY,
        "store",
        "retrained",
        "ds",
        "yhat",
        "yhat_upper",
        "yhat_lower",
    )


def _train_and_serve(
    training: TrainingRun, totals: DataFrame, horizon: int, settings: ModelSettings
) -> tuple[DataFrame, DataFrame]:
    """Run all stages through ``responses`` and return the packed series and the responses."""
    series = training.stage(
        "series", lambda: pack_totals(totals, training.keys, horizon, settings.rule)
    )
    training.register(lambda: settings.fit_packed(series, horizon))
    deployments = training.stage("deployments", lambda: _deploy(training))
    requests = training.stage(
        "requests", lambda: _build_requests(training, series, deployments)
    )
    return series, training.stage(
        "responses", lambda: _build_responses(training, requests, deployments, horizon)
    )


def _deploy(training: TrainingRun) -> DataFrame:
    snapshot = training.output.snapshot("deployments")
    current_deployments = (
        snapshot.read()
        if snapshot.exists()
        else DEPLOYMENTS.empty(training.output.spark)
    )
    return apply_rollout(
        rollout_of_latest(current_deployments, training.registry.versions())
    )


def _build_requests(
    training: TrainingRun, series: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Build one request per series with an endpoint. The payload is the series history, ending on ``newest_ds``."""
    endpoints = deployments.groupBy(*VERSION_KEY).agg(
        F.min("endpoint").alias("endpoint")
    )
    with_endpoints = (
        series.filter("n_history > 0")
        .withColumn("name", training.model_name)
        .join(endpoints, "name")
    )
    return with_endpoints.select(
        col("name").alias("call_id"),
        "endpoint",
        *training.keys,
        "name",
        col("version").cast("int"),
        last_history_date().alias("newest_ds"),
        encode_history(training.keys).alias("request"),
    )


def _build_responses(
    training: TrainingRun, requests: DataFrame, deployments: DataFrame, horizon: int
) -> DataFrame:
    endpoints = materialize(endpoint_models(deployments, training.registry.versions()))
    # Each endpoint receives one call, so there are no hot keys.
    hot_keys = endpoints.selectExpr("endpoint", "1L AS n").limit(0)
    return predict_json_responses(
        materialize(route_calls(requests, endpoints, hot_keys)),
        endpoints,
        horizon,
        hot_keys,
    )


def _build_report(responses: DataFrame, series: DataFrame) -> DataFrame:
    """Join recent and future predictions to actuals, filtering both to the report window before the join."""
    predictions = decode_predictions(
        responses.select("store", "version", "newest_ds", "response")
    )
    report_predictions = predictions.filter(
        col("ds") >= date_sub("newest_ds", REPORT_DAYS)
    )
    series_with_cutoff = series.withColumn(
        "since", date_sub(last_history_date(), REPORT_DAYS)
    )
    actuals = series_with_cutoff.selectExpr(
        "store", "inline(filter(history, day -> day.ds >= since))"
    )
    return attach_actuals(report_predictions, actuals, STORE_KEYS).select(
        "store", "ds", "version", "y", *PREDICTION_COLUMNS
    )
