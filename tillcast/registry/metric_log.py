"""Log metrics for named runs and join them to model versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tillcast.functions.dates import utc_now
from tillcast.functions.numeric import finite_or_null
from tillcast.operators.evaluation import METRICS
from tillcast.operators.skew import max_row_per_key, with_previous
from tillcast.registry.versions import is_usable, get_numbered_versions
from tillcast.sources.tables import AppendTable


class MetricLog:
    """An append-only log: ``log_id``, ``run_id``, ``run_name``, ``metric``, ``metric_value``, ``logged_at``."""

    def __init__(self, table: AppendTable) -> None:
        self.table = table

    def start_from(self, entries: DataFrame) -> None:
        """Seed the log with existing entries. Subsequent calls are no-ops."""
        self.table.append_once("imported", lambda: entries)

    def entries(self) -> DataFrame:
        """Return all log entries."""
        return self.table.read()

    def log(
        self, scores: DataFrame, run_name: str, label_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Append the four metrics of each row in ``scores`` and return the entries. Idempotent per ``run_name``.

        ``label_cols`` identify what was scored and are logged with the metrics. If ``scores`` has no
        ``run_id`` column, it is derived by hashing the run name and label values.
        """

        def build_entries() -> DataFrame:
            max_log_id = (
                self.entries().agg(F.max("log_id")).first()[0]
                if self.table.exists()
                else None
            )
            derived_run_id = md5(to_json(struct(lit(run_name), *label_cols)))
            scores_with_id = (
                scores
                if "run_id" in scores.columns
                else scores.withColumn("run_id", derived_run_id)
            )
            return scores_with_id.unpivot(
                ["run_id", *label_cols], list(METRICS), "metric", "metric_value"
            ).select(
                (monotonically_increasing_id() + (max_log_id or 0) + 1).alias("log_id"),
                "run_id",
                lit(run_name).alias("run_name"),
                "metric",
                "metric_value",
                utc_now().alias("logged_at"),
                *label_cols,
            )

        return self.table.append_once(f"run-{run_name}", build_entries)


def run_values(entries: DataFrame) -> DataFrame:
    """Pivot to one row per ``run_id`` with the latest value of each metric, or null if that value is not finite."""

    def get_latest_value(metric: str) -> Column:
        return finite_or_null(
            expr(
                f"max_by(metric_value, (logged_at, log_id)) FILTER (WHERE metric = '{metric}')"
            )
        )

    return entries.groupBy("run_id").agg(
        *[get_latest_value(metric).alias(metric) for metric in METRICS]
    )


def get_version_history(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each version with its metrics, its ``previous_version`` and the ``rmse_change`` between the two."""
    versions = get_numbered_versions(registry).select(
        "run_id", "name", col("version_no").alias("version")
    )
    version_metrics = versions.join(run_values(entries), "run_id", "left")
    return with_previous(
        version_metrics, ["name"], ["version", "run_id"], ["version", "rmse"]
    ).selectExpr(
        *version_metrics.columns,
        "previous.version AS previous_version",
        "rmse - previous.rmse AS rmse_change",
    )


def get_best_versions(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each model's usable version with the lowest logged RMSE, breaking ties by latest version.

    ``n_candidates`` is the number of versions compared.
    """
    usable_versions = (
        get_numbered_versions(registry)
        .filter(is_usable())
        .select("run_id", "name", "version", "version_no")
    )
    candidates = usable_versions.join(
        run_values(entries).select("run_id", "rmse"), "run_id"
    ).filter("rmse IS NOT NULL")
    order_by = [-col("rmse"), "version_no", "run_id"]
    return max_row_per_key(
        candidates, ["name"], order_by, count("*").alias("n_candidates")
    )
