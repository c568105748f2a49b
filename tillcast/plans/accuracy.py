"""Jobs that track published forecasts and evaluate their accuracy.

Unless noted otherwise, jobs include all published rows, even republished ones, and use the
uncleaned daily totals as actuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    datediff,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    trunc,
)

from tillcast.functions import metrics
from tillcast.functions.numeric import is_finite
from tillcast.operators import evaluation
from tillcast.operators.incremental import (
    FORECAST_KEYS,
    split_into_batches,
    merge_issued_forecasts,
)
from tillcast.operators.pruning import filter_to_range
from tillcast.operators.splitting import HORIZON, holdout_split
from tillcast.plans.common import STORE_KEYS, read_store_totals
from tillcast.registry.metric_log import MetricLog
from tillcast.sources.inputs import ISSUED_FORECASTS, STORES
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory, generate_batch_label

SOURCE_OF_STORE = ("store", "forecaster")


def _read_keyed_forecasts(spark: SparkSession, source: str) -> DataFrame:
    """Read published forecasts with a non-null store and date, since null join keys cannot match actuals."""
    return ISSUED_FORECASTS.read(spark, source).filter(
        "store IS NOT NULL AND ds IS NOT NULL"
    )


def _read_forecasts_with_actuals(
    spark: SparkSession, source: str, totals: DataFrame
) -> DataFrame:
    """Join published forecasts to daily totals, pruning the ledger scan to the forecasts' date range."""
    forecasts = _read_keyed_forecasts(spark, source)
    return evaluation.join_forecast_to_actuals(
        filter_to_range(totals, forecasts, "ds"), forecasts, STORE_KEYS
    )


def _read_evaluation_pairs(
    spark: SparkSession, source: str, totals: DataFrame
) -> DataFrame:
    return _read_forecasts_with_actuals(spark, source, totals).filter(is_finite("yhat"))


def upsert_current_forecasts(
    spark: SparkSession, source: str, *, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Upsert the latest prediction per store, forecaster and date into ``current_forecasts``, in batches."""
    target_table = OutputDirectory(spark, output).keyed(
        "current_forecasts", FORECAST_KEYS
    )
    forecasts = ISSUED_FORECASTS.read(spark, source)
    for batch in split_into_batches(forecasts, "forecast_id", batches) or [forecasts]:
        merge_issued_forecasts(target_table, batch)
    return target_table.read()


def holdout_forecast_pairs(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Join each store's holdout totals to the latest predictions issued before the holdout start date."""
    holdout = holdout_split(
        read_store_totals(spark, source, table), STORE_KEYS, horizon
    )
    pairs = evaluation.get_latest_pre_holdout_forecasts(
        _read_keyed_forecasts(spark, source), holdout, STORE_KEYS
    )
    return pairs.select(
        *SOURCE_OF_STORE,
        "ds",
        "issued_on",
        "y",
        "yhat",
        metrics.error().alias("residual"),
    )


def issued_forecast_accuracy(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    run: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute MAE, MSE, RMSE and MAPE of published forecasts per store and forecaster.

    The metrics are appended to ``accuracy_metrics``, once per ``run``.
    """
    pairs = _read_evaluation_pairs(
        spark, source, read_store_totals(spark, source, table)
    )
    scores = materialize(evaluation.evaluate(pairs, SOURCE_OF_STORE))
    MetricLog(OutputDirectory(spark, output).log("accuracy_metrics")).log(
        scores, run or generate_batch_label("accuracy"), SOURCE_OF_STORE
    )
    return scores


def extended_accuracy_metrics(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Evaluate published forecasts with metrics robust to zero sales: bias, median error, WAPE, sMAPE and MASE."""
    # MASE needs all daily totals, so the join and the scaling share one aggregation of the full ledger.
    totals = read_store_totals(spark, source, table)
    forecasts = _read_keyed_forecasts(spark, source).filter(is_finite("yhat"))
    scores = evaluation.robust_metrics(
        evaluation.join_forecast_to_actuals(totals, forecasts, STORE_KEYS),
        SOURCE_OF_STORE,
    )
    return evaluation.with_scaled_error(scores, totals, STORE_KEYS).drop("mae")


def interval_coverage(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Compute the coverage and width of published 95% prediction intervals per store and forecaster."""
    pairs = _read_forecasts_with_actuals(
        spark, source, read_store_totals(spark, source, table)
    )
    return evaluation.interval_quality(pairs, SOURCE_OF_STORE)


def accuracy_by_lead_time(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Compute error metrics per forecaster and lead time (days from the issue date to the predicted date)."""
    return (
        _read_evaluation_pairs(spark, source, read_store_totals(spark, source, table))
        .groupBy("forecaster", datediff("ds", "issued_on").alias("lead_days"))
        .agg(
            count("*").alias("n"),
            count_distinct("store").alias("n_stores"),
            metrics.bias(),
            metrics.mae(),
            metrics.rmse(),
            metrics.wape(),
        )
    )


def error_quantiles_approx(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error and the distinct store count per forecaster.

    Both estimates use sketches, so each task needs a fixed amount of memory per forecaster regardless of row count.
    """
    quantiles = percentile_approx(F.abs(metrics.error()), [0.5, 0.9, 0.99], 2_000)
    return (
        _read_evaluation_pairs(spark, source, read_store_totals(spark, source, table))
        .groupBy("forecaster")
        .agg(
            count("*").alias("n"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            hll_sketch_estimate(hll_sketch_agg("store", 16)).alias("n_stores"),
        )
    )


def accuracy_dashboard(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Aggregate accuracy by forecaster, market and month, with subtotals, and write it to ``accuracy_dashboard``.

    ``grain`` distinguishes a subtotal across all markets from the group of stores with a null market.
    """
    markets = STORES.read(spark, source).select("store", "market")
    totals = read_store_totals(spark, source, table).join(markets, "store", "left")
    pairs = _read_evaluation_pairs(spark, source, totals).withColumn(
        "month_start", trunc("ds", "month")
    )
    grains = {
        "market_month": ["market", "month_start"],
        "market": ["market"],
        "month": ["month_start"],
        "all": [],
    }
    grain = lit(list(grains))[2 * grouping("market") + grouping("month_start")]
    dashboard = pairs.groupingSets(
        [["forecaster", *columns] for columns in grains.values()],
        "forecaster",
        "market",
        "month_start",
    ).agg(
        grain.alias("grain"),
        count("*").alias("n"),
        count_distinct("store").alias("n_stores"),
        metrics.mae(),
        metrics.rmse(),
        metrics.wape(),
    )
    columns = [
        "forecaster",
        "grain",
        "market",
        "month_start",
        "n",
        "n_stores",
        "mae",
        "rmse",
        "wape",
    ]
    return OutputDirectory(spark, output).publish(
        "accuracy_dashboard", dashboard.select(*columns)
    )
