"""Register and look up versioned models.

A registry has one row per version: ``name``, ``version`` (an integer stored as a string), the ``run_id``
that produced it, the series keys, and the model coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    replace,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from tillcast.functions.dates import utc_now
from tillcast.models.prediction import COEFFICIENTS
from tillcast.operators.skew import max_row_per_key
from tillcast.sources.tables import AppendTable

MODEL_COLUMNS = (*COEFFICIENTS, "history_ds")

# Model signature, and the number of history rows stored as an input example.
INPUT_SCHEMA = "ds date, y double"
OUTPUT_SCHEMA = "ds date, yhat double, yhat_upper double, yhat_lower double"
EXAMPLE_ROWS = 5

# Metadata columns stored with each version. Imported versions may lack them.
_DESCRIPTION_TYPES = {
    "family": "string",
    "converged": "boolean",
    "interval_z": "double",
    "settings": "string",
    "input_schema": "string",
    "output_schema": "string",
    "input_example": "array<struct<ds: date, y: double>>",
}


def version_number() -> Column:
    """Cast ``version`` to an integer for numeric ordering; null unless it is 1 to 9 ASCII digits."""
    return when(col("version").rlike(r"\A[0-9]{1,9}\z"), col("version").try_cast("int"))


def is_usable() -> Column:
    """Check that a row holds a complete model, with no null or non-finite values and consistent array lengths."""
    finite_sql = "(abs({}) < double('inf')) IS TRUE".format
    seasonalities = ("yearly", "weekly", "daily")
    checks = [
        "first_ds < last_ds",
        *[finite_sql(name) for name in ("y_scale", "k", "m", "sigma")],
        "size(changepoints) = size(deltas)",
        *[f"size({name}) % 2 = 0" for name in seasonalities],
        *[
            f"forall({name}, weight -> {finite_sql('weight')})"
            for name in ("changepoints", "deltas", *seasonalities)
        ],
        "forall(history_ds, day -> day IS NOT NULL)",
    ]
    return expr(f"({' AND '.join(checks)}) IS TRUE")


def series_model_name(model: str, keys: Sequence[str]) -> Column:
    """The name of one series' model: ``catalog.schema.model`` followed by its key values."""
    if len(parts := model.split(".")) != 3 or not all(parts):
        raise ValueError(f"A model is named catalog.schema.model, got {model!r}.")
    # Escape key values to prevent name collisions between series.
    escaped = (
        replace(url_encode(col(key).cast("string")), lit("_"), lit("%5F"))
        for key in keys
    )
    values = [
        coalesce(replace(value, lit("."), lit("%2E")), lit("%null"))
        for value in escaped
    ]
    return concat_ws("_", lit(model), *values)


def get_numbered_versions(registry: DataFrame) -> DataFrame:
    """Return the rows with a valid version number, adding it as the integer ``version_no``."""
    return registry.withColumn("version_no", version_number()).filter(
        "version_no IS NOT NULL"
    )


def get_latest_versions(registry: DataFrame) -> DataFrame:
    """Return the latest version of each model, with ``version_no``, ``usable`` and ``n_versions``.

    The latest version is returned even if it is unusable; there is no silent fallback to an older one.
    """
    versions = get_numbered_versions(registry).withColumn("usable", is_usable())
    return max_row_per_key(
        versions, ["name"], ["version_no", "run_id"], count("*").alias("n_versions")
    )


def get_latest_usable_models(registry: DataFrame) -> DataFrame:
    """Return the latest version of each model, omitting models whose latest version is unusable."""
    return get_latest_versions(registry).filter("usable")


class ModelRegistry:
    """A model registry backed by an append-only table. Each run's versions are committed atomically."""

    def __init__(self, table: AppendTable, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)

    def start_from(self, versions: DataFrame) -> None:
        """Import the versions of an existing registry. Subsequent calls are no-ops."""
        self.table.append_once("imported", lambda: self._stored_form(versions))

    def versions(self) -> DataFrame:
        """Return all registered versions."""
        return self.table.read()

    def load(self, name: str, version: int | str | None = None) -> DataFrame:
        """Load a model version, by default the latest. Raise ``LookupError`` if it is missing or unusable."""
        rows = self.versions().filter(col("name") == name)
        selected = (
            get_latest_versions(rows)
            if version is None
            else rows.filter(col("version") == str(version))
        )
        model = selected.filter(is_usable()).select(*rows.columns)
        if model.isEmpty():
            raise LookupError(
                f"{name} has no usable model at version {'latest' if version is None else version}."
            )
        return model

    def with_run_ids(self, models: DataFrame, run: str) -> DataFrame:
        """Add a unique ``run_id`` to each model by hashing the run, the model name and its next version."""
        hash_input = concat_ws("\n", lit(run), "name", "version")
        return (
            self._with_next_version(models)
            .withColumn("run_id", md5(hash_input))
            .drop("version")
        )

    def register(self, models: DataFrame, run: str) -> DataFrame:
        """Register each model as the next version of its ``name`` and return the stored rows.

        Each row needs a unique ``name`` and a ``run_id``; ``family``, ``converged``, ``interval_z``,
        ``settings`` and ``input_example`` are optional. Registration is idempotent: if ``run`` is already
        registered, its versions are returned and nothing is appended.
        """
        metadata = {
            "created_at": utc_now(),
            "input_schema": lit(StructType.fromDDL(INPUT_SCHEMA).json()),
            "output_schema": lit(StructType.fromDDL(OUTPUT_SCHEMA).json()),
        }
        return self.table.append_once(
            f"run-{run}",
            lambda: self._stored_form(
                self._with_next_version(models).withColumns(metadata)
            ),
        )

    def _with_next_version(self, models: DataFrame) -> DataFrame:
        if not self.table.exists():
            return models.withColumn("version", lit("1"))
        max_versions = (
            self.versions().groupBy("name").agg(F.max(version_number()).alias("_taken"))
        )
        next_version = expr("string(coalesce(_taken, 0) + 1)")
        return (
            models.join(max_versions, "name", "left")
            .withColumn("version", next_version)
            .drop("_taken")
        )

    def _stored_form(self, versions: DataFrame) -> DataFrame:
        metadata_cols = [
            (col(name) if name in versions.columns else lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in _DESCRIPTION_TYPES.items()
        ]
        return versions.select(
            "run_id",
            "name",
            "version",
            *self.keys,
            "created_at",
            *MODEL_COLUMNS,
            *metadata_cols,
        )
