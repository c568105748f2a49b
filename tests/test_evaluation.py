"""Test forecast-to-actual joins, metrics and chart data on datasets small enough to verify by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import day, to_sorted_rows, series
from tillcast.operators.diagnostics import white_noise_test
from tillcast.operators.evaluation import (
    join_forecast_to_actuals,
    evaluate,
    holdout_predictions,
)
from tillcast.operators.report import build_chart_data

STORE_KEYS = ["store"]


def predictions(spark, values):
    return series(spark, values).withColumnRenamed("y", "yhat")


def test_predictions_join_actuals_on_date_regardless_of_row_order(spark):
    actuals_desc_df = series(spark, {1: [10, 20, 30, 40, None, math.nan]}).orderBy(
        "ds", ascending=False
    )
    joined_df = join_forecast_to_actuals(
        actuals_desc_df, predictions(spark, {1: [12, 18, 33, 36, 1, 1, 1]}), STORE_KEYS
    )
    assert to_sorted_rows(evaluate(joined_df, STORE_KEYS)) == [
        pytest.approx((1, 4, 2.75, 8.25, 2.872281, 0.125))
    ]


def test_zero_actual_yields_large_finite_mape(spark):
    joined_df = join_forecast_to_actuals(
        series(spark, {1: [0]}), predictions(spark, {1: [1]}), STORE_KEYS
    )
    assert evaluate(joined_df, STORE_KEYS).first().mape == 2.0**52


def test_holdout_predictions_start_at_first_holdout_date_per_series(spark):
    holdout_df = series(spark, {1: [0] * 3, 2: [0] * 4}).filter("day(ds) > store + 1")
    filtered_df = holdout_predictions(
        predictions(spark, dict.fromkeys((1, 2, 3), range(5))), holdout_df, STORE_KEYS
    )
    assert [(store, yhat) for store, _, yhat in to_sorted_rows(filtered_df)] == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 3),
        (2, 4),
    ]


def test_chart_data_includes_61_history_days_and_future_dates(spark):
    chart_rows = to_sorted_rows(
        build_chart_data(
            predictions(spark, {1: range(110), 2: [1]}),
            series(spark, {1: range(100)}),
            STORE_KEYS,
        )
    )
    assert chart_rows == [
        (1, day(i), i, i if i < 100 else None) for i in range(39, 110)
    ]


def test_ljung_box_distinguishes_white_noise_from_weekly_autocorrelation(spark):
    noise = np.random.default_rng(3).normal(size=(41, 407))
    noise_by_store = {
        store: [None if i % 9 == 0 else y for i, y in enumerate(noise[store])]
        for store in range(1, 41)
    }
    autocorrelated = noise[0, 7:] + 0.6 * noise[0, :-7]
    stats_by_store = {
        row.store: row
        for row in white_noise_test(
            series(spark, {0: autocorrelated, **noise_by_store}), STORE_KEYS
        ).collect()
    }

    centred = autocorrelated - autocorrelated.mean()
    n = len(autocorrelated)
    terms = [
        (centred[lag:] @ centred[:-lag] / (centred @ centred)) ** 2 / (n - lag)
        for lag in range(1, 15)
    ]
    assert stats_by_store[0].q_stat == pytest.approx(n * (n + 2) * sum(terms))
    assert stats_by_store[0].autocorrelated and stats_by_store[0].worst_lag == 7
    assert sum(stats_by_store[store].autocorrelated for store in noise_by_store) <= 6
