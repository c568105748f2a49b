"""Track deployed model versions in a table of ``endpoint``, ``name``, ``version`` and ``updated_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillcast.functions.dates import utc_now
from tillcast.operators.skew import max_row_per_key, null_safe_join, salted_join
from tillcast.registry.versions import is_usable, version_number

VERSION_KEY = ("name", "version")

# Maximum endpoints per model joined in one task. Each row may carry a copy of the model (a few kilobytes).
ENDPOINTS_PER_TASK = 50_000


def _join_model_rows(
    endpoints: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join endpoints to their model rows, salting the join to avoid skew from models with many endpoints."""
    return salted_join(endpoints, models, keys, "endpoint", "left", ENDPOINTS_PER_TASK)


def endpoint_models(deployments: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join endpoints to the registry on exact name and version; ``has_model`` flags a usable match."""
    endpoints = deployments.select("endpoint", *VERSION_KEY, "updated_at")
    deployed_versions = null_safe_join(
        registry, endpoints.select(*VERSION_KEY).distinct(), VERSION_KEY, "left_semi"
    )
    deduped_versions = max_row_per_key(
        deployed_versions.withColumn("has_model", is_usable()),
        VERSION_KEY,
        ["has_model", "run_id"],
    )
    return _join_model_rows(endpoints, deduped_versions, VERSION_KEY).withColumn(
        "has_model", expr("has_model IS TRUE")
    )


def unservable_endpoints(endpoints: DataFrame) -> DataFrame:
    """Return :func:`endpoint_models` rows with no usable model, setting ``problem`` to 'absent' or 'unusable'."""
    problem = expr("if(run_id IS NULL, 'absent', 'unusable')").alias("problem")
    return endpoints.filter("NOT has_model").select("endpoint", *VERSION_KEY, problem)


def rollout_of_latest(deployments: DataFrame, registry: DataFrame) -> DataFrame:
    """Plan a rollout of each model's latest version, defaulting to 1 for models with no versions.

    An undeployed model gets a new endpoint with the same name, unless that endpoint name is already in use.
    """
    latest_versions = registry.groupBy("name").agg(
        F.max(version_number()).alias("latest")
    )
    undeployed_models = latest_versions.join(
        deployments.select("name").distinct(), "name", "left_anti"
    )
    new_endpoints = undeployed_models.withColumn("endpoint", col("name")).join(
        deployments, "endpoint", "left_anti"
    )
    endpoints = _join_model_rows(deployments, latest_versions, ["name"]).unionByName(
        new_endpoints.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return _plan_endpoint_changes(
        endpoints, expr("string(coalesce(latest, 1))"), col("is_new")
    )


def rollout_of(deployments: DataFrame, chosen: DataFrame) -> DataFrame:
    """Plan a rollout of the model versions in ``chosen``, leaving other models' endpoints unchanged."""
    endpoints = _join_model_rows(
        deployments, chosen.select("name", col("version").alias("chosen")), ["name"]
    )
    return _plan_endpoint_changes(endpoints, coalesce("chosen", "version"), lit(False))


def _plan_endpoint_changes(
    endpoints: DataFrame, version: Column, is_new: Column
) -> DataFrame:
    """Return each endpoint with its target ``version``, its ``old_version`` and the required ``action``."""
    action = (
        when(is_new, "created")
        .when(version.eqNullSafe(col("version")), "unchanged")
        .otherwise("updated")
    )
    return endpoints.select(
        "endpoint",
        "name",
        col("version").alias("old_version"),
        version.alias("version"),
        action.alias("action"),
        "updated_at",
    )


def apply_rollout(rollout: DataFrame) -> DataFrame:
    """Return the deployments table after a rollout, refreshing ``updated_at`` only where the version changed."""
    updated_at = when(expr("version <=> old_version"), col("updated_at")).otherwise(
        utc_now()
    )
    return rollout.select("endpoint", *VERSION_KEY, updated_at.alias("updated_at"))
