"""Properties shared by all model families: no holdout leakage, reproducible results and correct training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import awkward_chain
from tests.support import assert_same_rows, day, to_sorted_rows, series
from tillcast.models import pooled, recurrent
from tillcast.models.kernels import lstm
from tillcast.models.packing import prepare_days_for_fitting
from tillcast.models.selection import forecast_with_best_family
from tillcast.operators.evaluation import evaluate
from tillcast.plans.common import STORE_KEYS, read_labelled_store_days
from tillcast.plans.evaluation import pooled_lag_forecast, recurrent_network_forecast
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory


@pytest.fixture(scope="module")
def other_holdout(tmp_path_factory, result, awkward) -> str:
    """Write a copy of the edge-case dataset with ledger rows reversed and different sales on every holdout day."""
    split = result("train_holdout_split", awkward).to_pylist()
    holdout_keys = {
        (row["ds"], row["store"]) for row in split if row["subset"] == "holdout"
    }
    ledger = [
        (
            line_id,
            date,
            store,
            dept,
            777.0 if (date, store) in holdout_keys else sales,
            loaded_at,
        )
        for line_id, date, store, dept, sales, loaded_at in reversed(
            awkward_chain.TABLES["sales_ledger"][1]
        )
    ]
    return awkward_chain.write(
        tmp_path_factory.mktemp("other_holdout"), sales_ledger=ledger
    )


@pytest.mark.parametrize(
    "job",
    [
        "forecast_all_stores",
        "department_forecasts",
        "holiday_promotion_forecast",
        "smoothing_forecast",
        "arima_forecast",
        "pooled_lag_forecast",
        "recurrent_network_forecast",
        "tune_additive_models",
    ],
)
def test_predictions_are_independent_of_holdout_sales_and_row_order(
    job, result, awkward, other_holdout
):
    original = result(job, awkward)
    perturbed = result(job, other_holdout)
    invariant_columns = [
        name for name in original.schema.names if name not in ("y", "holdout_mae")
    ]
    assert_same_rows(
        perturbed.select(invariant_columns), original.select(invariant_columns)
    )


def test_saved_regression_reproduces_job_predictions(spark, awkward, tmp_path):
    predictions = pooled_lag_forecast(spark, awkward, output=tmp_path)
    saved_model = OutputDirectory(spark, tmp_path).snapshot("pooled_model").read()
    features_df = pooled.with_lag_features(
        read_labelled_store_days(spark, awkward), STORE_KEYS
    )
    assert_same_rows(
        pooled.predict_pooled_holdout(features_df, saved_model, STORE_KEYS), predictions
    )


@pytest.mark.parametrize(
    "values", [[7] * 11, [7] * 40, [7, 7, 7, 6] + [7] * 10, [6, 7] + [7] * 10]
)
def test_regression_handles_short_or_constant_series(spark, values):
    features_df = pooled.with_lag_features(
        prepare_days_for_fitting(series(spark, {1: values}), STORE_KEYS), STORE_KEYS
    )
    predictions = pooled.predict_pooled_holdout(
        features_df, pooled.fit_pooled(features_df), STORE_KEYS
    )
    assert [row.yhat for row in predictions.collect()] == pytest.approx(
        [7] * 10, abs=1.5
    )


def test_saved_network_reproduces_job_predictions(spark, awkward, tmp_path):
    predictions = recurrent_network_forecast(spark, awkward, epochs=1, output=tmp_path)
    weights, config = recurrent.load_network(
        OutputDirectory(spark, tmp_path).snapshot("recurrent_model").read()
    )
    examples = recurrent.build_sequence_examples(
        read_labelled_store_days(spark, awkward), STORE_KEYS
    )
    assert_same_rows(
        recurrent.predict_network_holdout(examples, weights, STORE_KEYS, config),
        predictions,
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 4, 3))
    target = rng.normal(size=(5, 2))
    target[0, 0] = np.nan
    weights = rng.normal(size=len(lstm.initial_weights(3, 2, 2, seed=0)))

    def compute_loss(delta: np.ndarray) -> float:
        return lstm.loss_and_gradient(weights + delta, x, target, 2)[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        lstm.loss_and_gradient(weights, x, target, 2)[1], numerical_gradient, atol=1e-7
    )


def test_network_learns_trend_and_extrapolates_beyond_one_block(spark):
    trends = {
        store: 100 * (0.99 + store / 2000) ** np.arange(180) for store in range(40)
    }
    examples = materialize(
        recurrent.build_sequence_examples(
            prepare_days_for_fitting(series(spark, trends), STORE_KEYS, 30), STORE_KEYS
        )
    )

    def compute_holdout_mape(epochs: int) -> np.ndarray:
        config = recurrent.NetworkConfig(epochs=epochs)
        predictions = recurrent.predict_network_holdout(
            examples,
            recurrent.train_network(examples, STORE_KEYS, config),
            STORE_KEYS,
            config,
        )
        scores = evaluate(
            predictions.withColumn("far", col("lead_days") > recurrent.BLOCK_DAYS),
            ["far"],
        )
        return np.array([row.mape for row in scores.orderBy("far").collect()])

    assert (
        compute_holdout_mape(epochs=10) < 0.3 * compute_holdout_mape(epochs=0)
    ).all()


def test_network_training_is_independent_of_partitioning(spark, awkward):
    examples = materialize(
        recurrent.build_sequence_examples(
            read_labelled_store_days(spark, awkward), STORE_KEYS
        )
    )
    config = recurrent.NetworkConfig(epochs=1)
    single_partition_weights, multi_partition_weights = (
        recurrent.train_network(examples.repartition(n), STORE_KEYS, config)
        for n in (1, 7)
    )
    np.testing.assert_allclose(
        single_partition_weights, multi_partition_weights, atol=1e-9
    )


def test_store_with_one_day_of_history_uses_naive_model(result, awkward):
    rows = [
        row
        for row in to_sorted_rows(result("best_family_forecast", awkward))
        if row[0] == 5
    ]
    assert rows == [(5, day(160 + lead), "naive", 7.0) for lead in range(1, 11)]


def test_residual_autocorrelation_is_skipped_for_perfect_fits(result, awkward):
    rows_by_store = {
        row["store"]: row
        for row in result("residual_autocorrelation", awkward).to_pylist()
    }
    # Store 2 is constant and store 10 is linear; store 9 alternates, which the model cannot fit.
    assert all(
        (rows_by_store[store]["q_stat"], rows_by_store[store]["autocorrelated"])
        == (None, None)
        for store in (2, 10)
    )
    assert rows_by_store[9]["autocorrelated"] and rows_by_store[9]["worst_lag"] == 1


def test_each_series_is_forecast_with_its_best_model_family(spark):
    days = np.arange(70)
    actuals = {
        1: 50 + days % 7,
        2: 50 + days,
        3: 50 + days + 5 * (days % 7),
        4: np.full(70, 9),
    }
    totals = series(
        spark,
        {store: values[: 3 if store == 4 else 60] for store, values in actuals.items()},
    )
    rows = to_sorted_rows(forecast_with_best_family(totals, STORE_KEYS))
    assert [family for _, _, family, _ in rows[::10]] == [
        "naive",
        "line",
        "weekday",
        "naive",
    ]
    np.testing.assert_allclose(
        [yhat for *_, yhat in rows],
        np.concatenate([values[60:] for values in actuals.values()]),
    )
