"""Test that the additive model recovers synthetic signals and converges to the optimum."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    assert_same_rows,
    day,
    final_plan,
    to_sorted_rows,
    series,
    create_df,
)
from tillcast.functions.dates import hour_start
from tillcast.models.additive import AdditiveConfig, fit, fit_problems
from tillcast.models.baselines import forecast_linear, fit_linear, with_weekday_trend
from tillcast.models.forecasting import (
    fit_totals,
    forecast_with_regressors,
    run_forecast,
)
from tillcast.models.hourly import HOURLY_CONFIG, forecast_hourly
from tillcast.models.kernels import additive as kernel
from tillcast.models.packing import label_all_as_history
from tillcast.models.prediction import predict, score
from tillcast.sources.catalog import SchemaError

STORE_KEYS = ["store"]
DAYS = np.arange(1106)
EPOCH_DAYS = DAYS + day(0).toordinal() - 719163
SEASONAL = (
    100
    + 0.05 * DAYS
    + 10 * np.sin(2 * np.pi * EPOCH_DAYS / 7)
    + 20 * np.cos(2 * np.pi * EPOCH_DAYS / 365.25)
)
SIGNALS = {
    "constant": np.full(len(DAYS), 50.0),
    "seasonal": SEASONAL,
    "bent": 100 + 0.05 * DAYS + 0.2 * np.maximum(DAYS - 500, 0),
    "noisy": SEASONAL + np.random.default_rng(1).normal(0, 5, len(DAYS)),
    "damaged": np.where(
        DAYS % 11 == 0, np.nan, np.where(DAYS % 97 == 0, 10 * SEASONAL, SEASONAL)
    ),
}


@pytest.fixture(scope="module")
def planted(spark):
    rows = [
        (name, day(i), float(y))
        for name, values in SIGNALS.items()
        for i, y in enumerate(values)
    ]
    return run_forecast(
        create_df(spark, rows, "signal string, date date, units double"),
        ["signal"],
        "date",
        "units",
    )


def get_signal_forecast(run, signal: str):
    return run.forecast.where(col("signal") == signal).orderBy("ds").toPandas()


@pytest.mark.parametrize(
    ("signal", "truth"),
    [("constant", "constant"), ("seasonal", "seasonal"), ("damaged", "seasonal")],
)
def test_extrapolates_noiseless_signal_exactly(planted, signal, truth):
    future = get_signal_forecast(planted, signal).query("is_future")
    np.testing.assert_allclose(future.yhat, SIGNALS[truth][-10:], atol=1e-4)
    assert (future.yhat_upper - future.yhat_lower).between(1e-6, 0.1).all()


def test_recovers_slope_after_changepoint(spark, planted):
    np.testing.assert_allclose(
        get_signal_forecast(planted, "bent").yhat[-10:],
        SIGNALS["bent"][-10:],
        rtol=0.001,
    )
    # Yearly seasonality can absorb part of a slope change, so disable it when checking the trend slope.
    model = fit(
        series(spark, {1: SIGNALS["bent"]}), STORE_KEYS, AdditiveConfig(yearly=0)
    ).first()
    final_slope = (
        model.y_scale
        * (model.k + sum(model.deltas))
        / (model.last_ds - model.first_ds).days
    )
    assert final_slope == pytest.approx(0.25, abs=0.001)


def test_noise_estimate_and_interval_coverage_are_accurate(planted):
    model = planted.models.where("signal = 'noisy'").first()
    history = get_signal_forecast(planted, "noisy").dropna()
    assert model.y_scale * model.sigma == pytest.approx(5, rel=0.06)
    assert history.y.between(
        history.yhat_lower, history.yhat_upper
    ).mean() == pytest.approx(0.95, abs=0.02)


def test_components_sum_to_forecast_and_intervals_widen_with_horizon(spark, planted):
    date_rows = [
        (signal, day(i))
        for signal in ("seasonal", "bent", "unknown")
        for i in (-30, 500, 1200, 2000)
    ]
    dates = create_df(spark, date_rows, "signal string, ds date")
    rows = (
        predict(planted.models, dates, ["signal"], components=True)
        .orderBy("signal", "ds")
        .toPandas()
    )
    assert list(rows.signal) == ["bent"] * 4 + ["seasonal"] * 4
    np.testing.assert_allclose(
        rows.trend + rows.yearly + rows.weekly + rows.daily, rows.yhat
    )
    np.testing.assert_allclose(rows.trend[4:], [98.5, 125, 160, 200], atol=1e-3)
    widths = (rows.yhat_upper - rows.yhat_lower)[:4]
    assert widths[0] == pytest.approx(widths[1]) and widths[1] < widths[2] < widths[3]


def test_scoring_fitted_models_reproduces_forecast(planted):
    expected = planted.forecast.select(
        "signal", "ds", "yhat", "yhat_upper", "yhat_lower"
    )
    assert to_sorted_rows(score(planted.models, ["signal"])) == to_sorted_rows(expected)


def test_fit_matches_least_squares_with_flat_priors_and_no_changepoints(spark):
    df = series(spark, {1: SIGNALS["noisy"][:90]})
    ols_settings = {
        "yearly": 0,
        "daily": 0,
        "changepoints": 0,
        "trend_scale": 1e6,
        "seasonality_scale": 1e6,
    }
    weekly = predict(
        fit(df, STORE_KEYS, AdditiveConfig(**ols_settings)), df, STORE_KEYS
    )
    assert_same_rows(
        weekly.select("ds", "yhat"),
        with_weekday_trend(label_all_as_history(df), STORE_KEYS).select("ds", "yhat"),
    )
    linear = predict(
        fit(df, STORE_KEYS, AdditiveConfig(weekly=0, **ols_settings)), df, STORE_KEYS
    )
    assert_same_rows(
        linear.select("ds", "yhat"),
        predict(fit_linear(df, STORE_KEYS), df, STORE_KEYS).select("ds", "yhat"),
    )


@pytest.mark.parametrize(
    "keys",
    [{}, {"shop name": "'x'"}, {"region": "1", "dept": "'y'"}, {"shop": "int(NULL)"}],
)
def test_forecast_is_independent_of_key_columns(spark, keys):
    df = series(spark, {1: SIGNALS["noisy"][:60]})
    keyed_df = df.withColumns({name: expr(value) for name, value in keys.items()})
    run = run_forecast(keyed_df, list(keys), "ds", "y")
    baseline = run_forecast(df, STORE_KEYS, "ds", "y")
    assert to_sorted_rows(run.forecast.drop(*keys)) == to_sorted_rows(
        baseline.forecast.drop("store")
    )
    assert_same_rows(run.metrics.drop(*keys), baseline.metrics.drop("store"))
    assert predict(run.models, keyed_df, list(keys)).count() == 60


def test_rejects_keys_that_collide_with_model_columns(spark):
    with pytest.raises(SchemaError, match="Rename the key columns k"):
        run_forecast(
            series(spark, {1: [1]}).withColumnRenamed("store", "k"), ["k"], "ds", "y"
        )


def test_reports_short_series_without_failing(spark):
    run = run_forecast(
        series(spark, {1: [5] * 15, 2: [5] * 11, 3: [5] * 10, 4: [5] * 3}),
        STORE_KEYS,
        "ds",
        "y",
    )
    too_short = [
        (2, 1, "too_short", None),
        (3, 0, "too_short", None),
        (4, 0, "too_short", None),
    ]
    assert to_sorted_rows(run.problems) == [
        (1, 5, "simplified", ["yearly", "weekly", "daily", "trend"]),
        *too_short,
    ]
    assert to_sorted_rows(run.models.select("store", "n_history")) == [(1, 5)]


@pytest.mark.parametrize("length", [2, 3, 10, 20, 45, 200])
def test_short_noisy_history_has_bounded_forecast_and_adequate_coverage(spark, length):
    values = 200 + np.random.default_rng(length).normal(0, 25, (100, length + 10))
    history = series(spark, dict(enumerate(values[:, :length])))
    future = (
        score(fit(history, STORE_KEYS), STORE_KEYS, include_history=False)
        .orderBy("store", "ds")
        .toPandas()
    )
    assert future.yhat.between(50, 350).all()
    covered = (future.yhat_lower <= values[:, length:].ravel()) & (
        values[:, length:].ravel() <= future.yhat_upper
    )
    assert covered.mean() > (0.85 if length >= 45 else 0.45)


def test_unseen_weekday_is_predicted_as_weekly_mean(spark):
    df = series(
        spark, {1: [None if i % 7 == 6 else 100 + 10 * (i % 7) for i in range(140)]}
    )
    sunday_forecast = predict(fit(df, STORE_KEYS), df.where("y IS NULL"), STORE_KEYS)
    assert [row.yhat for row in sunday_forecast.collect()] == pytest.approx(
        [125] * 20, abs=0.01
    )


def test_linear_forecast_has_ols_prediction_interval(spark):
    models = fit_linear(series(spark, {1: [1, 3, 2, 5, 4, 6], 2: [1, 2]}), STORE_KEYS)
    rows = forecast_linear(models, STORE_KEYS, 10).orderBy("store", "ds").toPandas()
    # For store 1, Sxx is 17.5 and the residual sum of squares is 132 / 35; t(0.975, 4) is 2.7764.
    margins = 2.7764 * np.sqrt(
        132 / 35 / 4 * (1 + 1 / 6 + (np.arange(6, 16) - 2.5) ** 2 / 17.5)
    )
    np.testing.assert_allclose((rows.yhat_upper - rows.yhat)[:10], margins, rtol=1e-3)
    np.testing.assert_allclose(rows.yhat[10:], np.arange(3, 13))
    assert rows.yhat_lower[10:].isna().all() and rows.yhat_upper[10:].isna().all()


def test_reports_non_convergence_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(kernel, "MAX_STEPS", 1)
    fitted = fit_totals(series(spark, {1: SIGNALS["noisy"][:110]}), STORE_KEYS)
    assert to_sorted_rows(
        fit_problems(fitted, STORE_KEYS).select("store", "problem")
    ) == [(1, "not_converged")]


def test_recovers_external_regressor_effects(spark):
    sales = SEASONAL + 30 * (DAYS % 50 == 0) + 2 * (DAYS % 9)
    rows = [
        (1, day(i), float(sales[i]), "fair" if i % 50 == 0 else None, i % 9 / 40)
        for i in range(500)
    ]
    history = label_all_as_history(
        create_df(
            spark,
            rows,
            "store bigint, ds date, y double, event string, discount double",
        )
    )
    effects = {"events": ["event"], "prices": ["discount"]}
    forecast = (
        forecast_with_regressors(history, STORE_KEYS, effects).orderBy("ds").toPandas()
    )
    np.testing.assert_allclose(forecast.events, 30 * (DAYS[:500] % 50 == 0), atol=1e-4)
    np.testing.assert_allclose(forecast.prices, 2 * (DAYS[:500] % 9), atol=1e-4)
    np.testing.assert_allclose(forecast.base, SEASONAL[:500], atol=1e-4)


@pytest.mark.parametrize("changepoint_scale", [0.005, 0.05, 0.5])
@pytest.mark.parametrize("length", [2, 3, 12, 45, 400, 1100])
def test_posterior_mode_satisfies_optimality_conditions(length, changepoint_scale):
    days = EPOCH_DAYS[:length]
    y = (SIGNALS["noisy"] + SIGNALS["bent"])[:length]
    t, y = DAYS[:length] / (length - 1), y / y.max()
    seasonal_features = np.hstack(
        [kernel.fourier_features(days, 365.25, 10), kernel.fourier_features(days, 7, 3)]
    )
    smooth_features = np.column_stack(
        [5 * t, np.full(length, 5), 10 * seasonal_features]
    )
    hinge_features = np.maximum(t[:, None] - kernel.place_changepoints(t, 25, 0.8), 0)
    weights, deltas, sigma, converged = kernel.posterior_mode(
        smooth_features, hinge_features, y, changepoint_scale
    )

    residual = y - smooth_features @ weights - hinge_features @ deltas
    scaled_gradient = changepoint_scale * hinge_features.T @ residual / sigma**2
    assert converged
    np.testing.assert_allclose(
        smooth_features.T @ residual / sigma**2, weights, atol=1e-4
    )
    np.testing.assert_allclose(
        scaled_gradient[deltas != 0], np.sign(deltas[deltas != 0]), atol=1e-4
    )
    assert (np.abs(scaled_gradient) <= 1 + 1e-4).all()
    if sigma > kernel.MIN_SIGMA:
        assert length + 4 * sigma**2 == pytest.approx(
            residual @ residual / sigma**2, rel=1e-5
        )


def test_hourly_fit_with_outlier_timestamp_matches_zero_filled_grid(spark):
    sales = expr(
        "double(if(id = 450000 OR id >= 477000 AND id % 24 > 7, 5 + pmod(hash(id), 20), 0)) AS y"
    )
    grid = spark.range(450_000, 477_840).select(
        lit(1).alias("store"), hour_start("id").alias("ds"), sales
    )
    actual = (
        forecast_hourly(grid.where("y > 0"), STORE_KEYS, 30).orderBy("ds").toPandas()
    )
    expected = (
        predict(fit(grid, STORE_KEYS, HOURLY_CONFIG), grid, STORE_KEYS)
        .orderBy("ds")
        .toPandas()
    )
    assert (
        actual.ds[:-30].equals(expected.ds)
        and actual.ds.is_unique
        and actual.y[-30:].isna().all()
    )
    for name in ("y", "yhat", "yhat_upper"):
        np.testing.assert_allclose(actual[name][:-30], expected[name], atol=1e-5)


def test_noise_is_not_underestimated_for_short_history(spark):
    values = 100 + np.random.default_rng(2).normal(0, 10, (300, 16))
    models = fit(series(spark, dict(enumerate(values))), STORE_KEYS)
    assert models.agg(expr("sqrt(avg(pow(y_scale * sigma, 2)))")).first()[
        0
    ] == pytest.approx(10, rel=0.05)


def test_scoring_uses_whole_stage_codegen_from_explode_onward(planted):
    *downstream_nodes, generate_node = (
        final_plan(score(planted.models, ["signal"]))
        .partition("Generate")[0]
        .splitlines()
    )
    projections = [node for node in downstream_nodes if "Project" in node]
    assert "SIN(" in "".join(projections) and all(
        node.lstrip(" +-").startswith("*(") for node in [*projections, generate_node]
    )
