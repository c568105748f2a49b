"""Register fitted models, ordering the writes so that an interrupted run can be safely resumed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, reverse, struct, transform, when

from tillcast.models.additive import fit_problems, to_model_table
from tillcast.models.forecasting import score_holdout
from tillcast.models.packing import last_history_date
from tillcast.registry.metric_log import MetricLog
from tillcast.registry.versions import (
    EXAMPLE_ROWS,
    ModelRegistry,
    get_latest_versions,
    series_model_name,
)
from tillcast.sources.catalog import SchemaError
from tillcast.sources.tables import OutputDirectory, JobRun

# Column names used by the registry, deployment and call tables. Key columns must not collide with these.
RESERVED_NAMES = frozenset(
    "name version run_id created_at family history_ds endpoint call_id request newest_ds response outcome pos".split()
)


class TrainingRun(JobRun):
    """A resumable run that trains ``model`` for multiple series and writes its tables to ``output``.

    The run persists the fitted series, logs the metrics and then registers the versions, so a version
    is never visible without its metrics. A resumed run skips completed steps.
    """

    def __init__(
        self,
        output: OutputDirectory,
        model: str,
        keys: Sequence[str],
        purpose: str,
        name: str | None = None,
    ) -> None:
        if conflicting_keys := sorted(
            RESERVED_NAMES.intersection(key.lower() for key in keys)
        ):
            raise SchemaError(
                f"Rename the key columns {', '.join(conflicting_keys)}: the registry uses these names."
            )
        super().__init__(output, purpose, name)
        self.keys = list(keys)
        self.model_name = series_model_name(model, keys)
        self.registry = ModelRegistry(output.log("model_registry"), keys)
        self.metric_log = MetricLog(output.log("run_metrics"))

    def fitted(self, fit_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the series from ``fit_fn`` with a model ``name`` and ``run_id`` added, persisted once per run."""
        return self.stage(
            "fitted_series",
            lambda: self.registry.with_run_ids(
                fit_fn().withColumn("name", self.model_name), self.name
            ),
        )

    def register(self, fit_fn: Callable[[], DataFrame]) -> DataFrame:
        """Log holdout metrics, register the models from ``fit_fn``, record fit problems and return the new versions."""
        fitted_series = self.fitted(fit_fn)
        successful_fits = fitted_series.filter("status = 'ok'")
        self.metric_log.log(score_holdout(successful_fits, ["run_id"]), self.name)
        family = (
            "family"
            if "family" in successful_fits.columns
            else lit("additive").alias("family")
        )
        metadata_cols = [
            name
            for name in ("converged", "interval_z", "settings")
            if name in successful_fits.columns
        ]
        input_example = F.slice(reverse("history"), 1, EXAMPLE_ROWS)
        input_example = transform(
            input_example, lambda day: struct(day["ds"], day["y"])
        ).alias("input_example")
        models = to_model_table(
            successful_fits,
            self.keys,
            "name",
            "run_id",
            family,
            *metadata_cols,
            input_example,
        )
        versions = self.registry.register(models, self.name)
        self.stage("fit_problems", lambda: fit_problems(fitted_series, self.keys))
        return versions

    def with_refresh_action(self, packed: DataFrame) -> DataFrame:
        """Add the model ``name``, ``latest_run_id`` and refresh ``action`` columns to packed series.

        ``action`` is 'created' if the model has no versions, 'kept' if its latest version is usable and
        was trained through the last history date, and 'refitted' otherwise.
        """
        latest_versions = get_latest_versions(self.registry.versions()).select(
            "name", "run_id", "usable", "last_ds"
        )
        action = (
            when(isnull("run_id"), "created")
            .when(col("usable") & (col("last_ds") >= last_history_date()), "kept")
            .otherwise("refitted")
        )
        named_series = packed.withColumn("name", self.model_name)
        joined = named_series.join(latest_versions, "name", "left")
        return joined.select(
            *named_series.columns,
            col("run_id").alias("latest_run_id"),
            action.alias("action"),
        )
