"""Monitor deployed models and published forecasts against a stream of sales.

Deployments, models and published forecasts are read once, when a job starts. Changes to them take
effect after a restart, and only for rows that arrive from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillcast.models.inspection import score_since_training
from tillcast.operators.evaluation import distance_outside_interval, has_valid_interval
from tillcast.operators.incremental import (
    FORECAST_KEYS,
    TOTAL_KEYS,
    get_affected_days,
    merge_sales_lines,
    newest_forecasts,
    aggregate_ledger_lines,
)
from tillcast.operators.pruning import value_range
from tillcast.operators.skew import null_safe_join
from tillcast.plans.common import STORE_KEYS, read_deployed_endpoints
from tillcast.sources.inputs import ISSUED_FORECASTS, LOADED_SALES
from tillcast.sources.scratch import cached, materialize
from tillcast.sources.tables import OutputDirectory, partition_by_hash
from tillcast.streaming.runner import consume_stream


def stream_model_errors(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each deployed model's error metrics on post-training sales in ``error_stream/model_errors``.

    Each batch rescores only the affected stores, using their stored totals, so a day revised by
    late-arriving lines is counted once, with its latest total.
    """
    output_dir = OutputDirectory(spark, output).within("error_stream")
    totals_table = output_dir.keyed("daily_totals", TOTAL_KEYS)
    errors_table = output_dir.keyed(
        "model_errors", ["endpoint"], partition_by_hash("endpoint")
    )
    models = materialize(
        read_deployed_endpoints(spark, source).filter("has_model").drop("history_ds")
    )

    def process_batch(lines: DataFrame, label: str) -> None:
        merge_sales_lines(totals_table, lines, label)
        affected_stores = get_affected_days(lines).select("store").distinct()
        with cached(
            null_safe_join(models, affected_stores, STORE_KEYS, "left_semi")
        ) as affected_models:
            min_training_end, _ = value_range(affected_models, "last_ds")
            actuals = totals_table.read().filter(col("ds") > min_training_end)
            scores = score_since_training(
                affected_models, actuals, STORE_KEYS, ["endpoint"]
            )
            errors_table.upsert(
                scores.drop("coverage"), label, delete_when=col("n") == 0
            )

    consume_stream(
        LOADED_SALES, source, process_batch, output_dir, files_per_batch, every
    )
    return errors_table.read()


def stream_interval_alerts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``alert_stream/alerts``: days with sales outside their latest published prediction interval.

    An alert is updated when late-arriving lines change the day's total, and deleted when the total
    moves inside the interval or becomes null.
    """
    output_dir = OutputDirectory(spark, output).within("alert_stream")
    totals_table = output_dir.keyed("daily_totals", TOTAL_KEYS)
    alerts_table = output_dir.keyed("alerts", FORECAST_KEYS)
    forecasts = newest_forecasts(ISSUED_FORECASTS.read(spark, source)).filter(
        has_valid_interval()
    )
    intervals = materialize(
        forecasts.select(*FORECAST_KEYS, "yhat_lower", "yhat_upper")
    )
    in_forecast_range = col("ds").between(*value_range(intervals, "ds"))

    def process_batch(lines: DataFrame, label: str) -> None:
        # Cache the aggregate shared by the merge and the affected-days lookup, so the lines are read once.
        with cached(aggregate_ledger_lines(lines)):
            merge_sales_lines(totals_table, lines, label)
            affected_totals = totals_table.read_keys(
                get_affected_days(lines).filter(in_forecast_range)
            )
            alert_candidates = intervals.join(affected_totals, list(TOTAL_KEYS)).select(
                *FORECAST_KEYS,
                "y",
                "yhat_lower",
                "yhat_upper",
                expr("if(y < yhat_lower, 'below', 'above')").alias("direction"),
                distance_outside_interval().alias("excess"),
            )
            alerts_table.upsert(
                alert_candidates, label, delete_when=expr("y IS NULL OR excess = 0")
            )

    consume_stream(
        LOADED_SALES, source, process_batch, output_dir, files_per_batch, every
    )
    return alerts_table.read()
