"""Model lifecycle jobs: train, register, retrain, compare and deploy model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.dates import future_dates
from tillcast.models.additive import MIN_HISTORY
from tillcast.models.packing import pack_series
from tillcast.models.prediction import predict_at
from tillcast.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON
from tillcast.plans.common import (
    MODEL_NAME,
    STORE_KEYS,
    read_labelled_store_days,
    read_store_totals,
)
from tillcast.registry import challenge, deployments
from tillcast.registry.metric_log import (
    get_best_versions,
    run_values,
    get_version_history,
)
from tillcast.registry.training import TrainingRun
from tillcast.registry.versions import get_latest_versions
from tillcast.sources.catalog import InputTable
from tillcast.sources.inputs import DEPLOYMENTS, REGISTRY, RUN_METRICS
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory


def _init_training_run(
    output_dir: OutputDirectory, source: str, model: str, purpose: str, run: str | None
) -> TrainingRun:
    """Create a training run and seed its registry and metric log from the source tables."""
    spark = output_dir.spark
    training_run = TrainingRun(output_dir, model, STORE_KEYS, purpose, run)
    training_run.registry.start_from(REGISTRY.read(spark, source))
    training_run.metric_log.start_from(RUN_METRICS.read(spark, source))
    return training_run


def train_and_register(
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
    """Train and evaluate a model per store, register it as a new version, and log its metrics.

    The ``model_registry`` and ``run_metrics`` output tables are seeded from the source. Rerunning the job
    resumes an interrupted run, or starts a new one if the last run completed; a named ``run`` executes at
    most once. Stores with insufficient history and fits that did not converge are written to ``fit_problems``.
    """
    training_run = _init_training_run(
        OutputDirectory(spark, output), source, model, "training", run
    )
    versions = training_run.register(
        lambda: settings.fit(
            read_store_totals(spark, source, table), STORE_KEYS, horizon
        )
    )
    training_run.finish()
    return versions.join(
        run_values(training_run.metric_log.entries()), "run_id"
    ).selectExpr(
        "name",
        "store",
        "int(version) AS version",
        "run_id",
        "bigint(size(history_ds)) AS n_history",
        "first_ds",
        "last_ds",
        "mae",
        "rmse",
    )


def retrain_stale_models(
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
    """Retrain only the stores whose latest model is missing, unusable or behind their training history.

    New versions are written to the output registry, as in :func:`train_and_register`. Returns the
    action taken for each store and its current model's next-day forecast.
    """
    training_run = _init_training_run(
        OutputDirectory(spark, output), source, model, "refresh", run
    )

    def build_refresh_plan() -> DataFrame:
        packed = pack_series(
            read_labelled_store_days(spark, source, table, horizon, settings.rule),
            STORE_KEYS,
        )
        return training_run.with_refresh_action(
            packed.filter(col("n_history") >= MIN_HISTORY)
        )

    refresh_plan = training_run.stage("refresh_plan", build_refresh_plan)
    new_versions = training_run.register(
        lambda: settings.fit_packed(
            repartition_by_keys(refresh_plan.filter("action <> 'kept'"), STORE_KEYS),
            horizon,
        )
    )
    training_run.finish()
    current_runs = refresh_plan.join(
        new_versions.select("name", "run_id"), "name", "left"
    )
    current_runs = current_runs.selectExpr(
        "store", "action", "coalesce(run_id, latest_run_id) AS run_id"
    )
    models = current_runs.join(training_run.registry.versions().drop("store"), "run_id")
    return predict_at(models, future_dates("last_ds", 1)).selectExpr(
        "store", "action", "int(version) AS version", "last_ds", "yhat AS next_yhat"
    )


def latest_model_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest version of each registered or deployed model, and whether it can be loaded.

    A model with no versions defaults to version 1, the first version it will be assigned.
    """
    registry = REGISTRY.read(spark, source)
    model_names = (
        registry.select("name")
        .union(DEPLOYMENTS.read(spark, source).select("name"))
        .distinct()
    )
    return model_names.join(get_latest_versions(registry), "name", "left").selectExpr(
        "name",
        "coalesce(n_versions, 0) AS n_versions",
        "coalesce(version_no, 1) AS latest_version",
        "run_id",
        "usable IS TRUE AS usable",
    )


def version_metric_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each registered version with its logged metrics and the RMSE change from the previous version."""
    return get_version_history(
        REGISTRY.read(spark, source), RUN_METRICS.read(spark, source)
    )


def _read_current_table(
    table: InputTable, source: str, output_dir: OutputDirectory
) -> DataFrame:
    """Read a table from the output directory, falling back to the source if it has not been written yet."""
    snapshot = output_dir.snapshot(table.name)
    return (
        snapshot.read() if snapshot.exists() else table.read(output_dir.spark, source)
    )


def deploy_latest_versions(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deploy the latest version of each model, updating existing endpoints and creating missing ones.

    Writes the changes to ``rollout``, the upserted table to ``deployments``, and endpoints whose
    version is missing or unusable to ``unservable_endpoints``. Versions are read from the ``registry``
    table if given, otherwise from the output registry written by a training job, falling back to the source.
    """
    output_dir = OutputDirectory(spark, output)
    versions = (
        REGISTRY.read(spark, source, registry)
        if registry
        else _read_current_table(REGISTRY, source, output_dir)
    )
    rollout = output_dir.publish(
        "rollout",
        deployments.rollout_of_latest(
            _read_current_table(DEPLOYMENTS, source, output_dir), versions
        ),
    )
    updated_deployments = output_dir.publish(
        "deployments", deployments.apply_rollout(rollout)
    )
    endpoints = deployments.endpoint_models(updated_deployments, versions)
    output_dir.publish(
        "unservable_endpoints", deployments.unservable_endpoints(endpoints)
    )
    return rollout.selectExpr(
        "endpoint", "name", "old_version", "int(version) AS version", "action"
    )


def promote_best_versions(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Update each model's endpoints to the usable version with the lowest logged RMSE.

    Writes the changes to ``rollout`` and the updated table to ``deployments``.
    """
    output_dir = OutputDirectory(spark, output)
    best_versions = materialize(
        get_best_versions(
            _read_current_table(REGISTRY, source, output_dir),
            _read_current_table(RUN_METRICS, source, output_dir),
        )
    )
    rollout = output_dir.publish(
        "rollout",
        deployments.rollout_of(
            _read_current_table(DEPLOYMENTS, source, output_dir), best_versions
        ),
    )
    output_dir.publish("deployments", deployments.apply_rollout(rollout))
    update_counts = rollout.filter("action = 'updated'").groupBy("name").count()
    return best_versions.join(update_counts, "name", "left").selectExpr(
        "name",
        "version_no AS best_version",
        "run_id",
        "rmse",
        "n_candidates",
        "coalesce(count, 0) AS n_switched",
    )


def deploy_if_better(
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
    """Train a challenger per store and promote it only if it beats the champion on days held out from both.

    Writes the same tables as :func:`train_and_register`, appends each decision with both RMSEs to
    ``deployment_decisions``, and writes the updated ``deployments`` table. Does not create endpoints.
    """
    output_dir = OutputDirectory(spark, output)
    training_run = _init_training_run(output_dir, source, model, "challenge", run)
    fitted_series = training_run.fitted(
        lambda: settings.fit(
            read_store_totals(spark, source, table), STORE_KEYS, horizon
        )
    )
    challengers = training_run.register(lambda: fitted_series)

    def evaluate_challengers() -> DataFrame:
        previous_versions = training_run.registry.versions().join(
            challengers, "run_id", "left_anti"
        )
        champions = deployments.endpoint_models(
            _read_current_table(DEPLOYMENTS, source, output_dir), previous_versions
        ).drop("history_ds")
        return challenge.compare_champion_challenger(
            materialize(champions),
            challengers.join(fitted_series.select("run_id", "holdout"), "run_id"),
        )

    decisions = output_dir.log("deployment_decisions").append_once(
        f"run-{training_run.name}", evaluate_challengers
    )
    training_run.stage("deployments", lambda: deployments.apply_rollout(decisions))
    training_run.finish()
    return decisions.drop("updated_at")
