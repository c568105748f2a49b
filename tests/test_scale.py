"""Tests for physical plan structure and skew handling, using a hot key that holds a third of the rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, median, spark_partition_id

from tests.support import assert_same_rows, final_plan, to_sorted_rows, session_settings
from tillcast.cli import discover_jobs
from tillcast.operators import events, skew
from tillcast.operators.evaluation import join_forecast_to_actuals, evaluate
from tillcast.operators.series import daily_totals
from tillcast.registry import deployments
from tillcast.registry.versions import get_latest_usable_models
from tillcast.sources.inputs import REGISTRY
from tillcast.sources.scratch import materialize

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have a null key."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 500) AS key",
        "double(pmod(hash(id), 100000)) AS value",
    )


def test_salted_join_spreads_hot_key_and_preserves_rows(spark, lopsided):
    lookup = (
        lopsided.filter("key IS NULL OR key > 9")
        .groupBy("key")
        .agg(F.max("value").alias("top"))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        salted = skew.salted_join(
            lopsided, lookup, ["key"], "id", "left", rows_per_task=200
        )
        assert_same_rows(salted, skew.null_safe_join(lopsided, lookup, ["key"], "left"))
        matches_per_partition = [
            count
            for _, count in salted.groupBy(spark_partition_id())
            .agg(F.count("top"))
            .collect()
        ]
    assert max(matches_per_partition) < 6_000


@pytest.mark.parametrize(
    "join",
    [
        deployments.endpoint_models,
        deployments.rollout_of_latest,
        deployments.rollout_of,
    ],
)
def test_hot_model_endpoints_are_spread_across_tasks(
    spark, small_chain, monkeypatch, join
):
    model = materialize(
        get_latest_usable_models(REGISTRY.read(spark, small_chain))
        .orderBy("name")
        .limit(1)
    )
    exploded_df = model.selectExpr(
        "explode(sequence(1, 4000)) AS endpoint",
        "name",
        "version",
        "created_at AS updated_at",
    )
    endpoints = exploded_df.withColumn("endpoint", col("endpoint").cast("string"))
    expected = join(endpoints, model).drop("history_ds").toArrow()
    monkeypatch.setattr(deployments, "ENDPOINTS_PER_TASK", 50)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        distributed = (
            join(endpoints, model)
            .drop("history_ds")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert (
        distributed.drop_columns("task")
        .sort_by("endpoint")
        .equals(expected.sort_by("endpoint"))
    )
    assert (
        len(distributed) == 4_000
        and max(Counter(distributed["task"].to_pylist()).values()) < 1_200
    )


@pytest.mark.parametrize("rows", [30_000, 29_997])
def test_clamping_preserves_median_and_reduces_cardinality(lopsided, rows):
    df = lopsided.filter(col("id") < rows)
    clamped = skew.clamp_around_median(df, ["key"], "value", rows_per_task=5_000)
    assert to_sorted_rows(
        clamped.groupBy("key").agg(median("value"))
    ) == to_sorted_rows(df.groupBy("key").agg(median("value")))
    assert clamped.filter("key IS NULL").select("value").distinct().count() < 30


def test_with_previous_matches_lag_across_blocks(lopsided):
    sparse = lopsided.filter("id NOT BETWEEN 5000 AND 9000")
    expected = sparse.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    actual = skew.with_previous(sparse, ["key"], ["id"], ["value"], block_size=1_000)
    assert_same_rows(
        actual.select(*sparse.columns, col("previous.value").alias("before")), expected
    )


def test_aqe_splits_partition_skewed_by_republished_forecasts(spark, lopsided):
    forecasts = lopsided.selectExpr(
        "coalesce(key, -1) AS store",
        "DATE '2024-01-01' + int(store) AS ds",
        "value AS yhat",
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with session_settings(spark, {**NO_BROADCAST, **low_threshold_conf}):
        scores = evaluate(
            join_forecast_to_actuals(
                daily_totals(forecasts, ["store"], "ds", "yhat"), forecasts, ["store"]
            ),
            ["store"],
        )
        assert "skew=true" in final_plan(scores)


# One shuffle aggregates the lines and one partitions by series. Scoring a fitted model needs a third,
# because Spark loses partitioning information once rows have passed through Python.
EXPECTED_SHUFFLES = {
    "outlier_fences": 2,
    "impute_weekday_median": 2,
    "rolling_sales_features": 2,
    "autocorrelation_by_lag": 2,
    "stationarity_test": 2,
    "weekly_decomposition": 2,
    "linear_trend_holdout": 2,
    "department_forecasts": 2,
    "weekly_forecast": 2,
    "smoothing_forecast": 2,
    "arima_forecast": 2,
    "evaluate_holdout": 3,
    "rolling_origin_backtest": 3,
    "residual_autocorrelation": 3,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_series_jobs_scan_once_and_shuffle_only_aggregates(spark, small_chain, job):
    plan = final_plan(discover_jobs()[job](spark, small_chain))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") == EXPECTED_SHUFFLES[job]
        and "Join" not in plan
    )
    assert "partial_sum" in plan.rpartition("Exchange")[2]
    assert plan.count("ArrowEvalPython") <= 1 and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan and "loaded_at" not in plan


def test_both_quartiles_are_computed_with_one_sort(spark, small_chain):
    assert (
        final_plan(discover_jobs()["outlier_fences"](spark, small_chain)).count(
            "percentile_disc"
        )
        == 1
    )


def test_store_filter_is_pushed_down_to_scan(spark, small_chain):
    plan = final_plan(discover_jobs()["forecast_single_store"](spark, small_chain))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(store,1\)", plan)


@pytest.mark.parametrize(
    "job",
    ["holiday_promotion_features", "holiday_promotion_forecast", "promotion_uplift"],
)
def test_promotion_jobs_scan_ledger_once(spark, small_chain, monkeypatch, job):
    plans = []
    monkeypatch.setattr(
        events,
        "materialize",
        lambda df: plans.append(final_plan(df)) or materialize(df),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(final_plan(discover_jobs()[job](spark, small_chain)))
    assert "".join(plans).count("sales_ledger") == 1


def test_predictions_with_invalid_dates_are_filtered_before_endpoint_join(
    spark, small_chain
):
    with session_settings(spark, NO_BROADCAST):
        plan = final_plan(
            discover_jobs()["endpoint_accuracy_report"](spark, small_chain)
        )
    assert (
        re.search(r"Filter .*isnotnull\(try_cast\(substring\(ds", plan)
        and "response" not in plan
    )


@pytest.mark.parametrize(
    "job", ["accuracy_by_lead_time", "validate_models_on_new_data"]
)
def test_accuracy_jobs_push_down_prediction_date_filter(spark, small_chain, job):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(discover_jobs()[job](spark, small_chain))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan(OrEqual)?\(date,", plan)


@pytest.mark.parametrize(
    "job",
    [
        "holiday_promotion_features",
        "promotion_uplift",
        "holiday_effects",
        "version_metric_history",
        "forecast_components",
        "validate_models_on_new_data",
        "predict_requested_dates",
        "endpoint_accuracy_report",
        "holdout_forecast_pairs",
        "extended_accuracy_metrics",
    ],
)
def test_join_jobs_use_equi_joins_and_no_python_udfs(spark, small_chain, result, job):
    with session_settings(spark, NO_BROADCAST):
        shuffled = discover_jobs()[job](spark, small_chain)
        assert not re.search("NestedLoop|Cartesian|Python", final_plan(shuffled))
        actual = shuffled.toArrow()
    assert_same_rows(actual, result(job, small_chain))


@pytest.mark.parametrize(
    "job",
    [
        "prepare_training_history",
        "line_fences_approx",
        "pooled_lag_forecast",
        "tune_additive_models",
    ],
)
def test_jobs_recover_from_executor_loss(spark, awkward, result, monkeypatch, job):
    expected = result(job, awkward)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def inject_executor_loss_after(action):
        def wrapper(*args, **kwargs):
            return_value = action(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            return return_value

        return wrapper

    for cls, method_name in (
        (DataFrameWriter, "save"),
        (type(spark.range(1)), "checkpoint"),
    ):
        monkeypatch.setattr(
            cls, method_name, inject_executor_loss_after(getattr(cls, method_name))
        )
    assert_same_rows(discover_jobs()[job](spark, awkward), expected)
