"""Check fitted models against NumPy baselines and holdout accuracy, since they have no exact expected output."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql

DAILY_SEASONS = ((365.25, 10), (7, 3))
LONG_HISTORY = 365


@pytest.fixture(scope="module")
def frame(result, chain):
    return lambda job, source=chain: result(job, source).to_pandas(date_as_object=False)


def epoch_days(timestamps: pd.Series) -> np.ndarray:
    return ((timestamps - pd.Timestamp(0)) / pd.Timedelta(days=1)).to_numpy()


def predict_least_squares(
    train_df: pd.DataFrame,
    predict_df: pd.DataFrame,
    seasonalities=(),
    time_col: str = "ds",
) -> np.ndarray:
    """Fit a linear trend and seasonal Fourier terms to ``train_df`` and return predictions for ``predict_df``."""

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        days = epoch_days(df[time_col])
        angles = [
            2 * np.pi * harmonic * days / period
            for period, order in seasonalities
            for harmonic in range(1, order + 1)
        ]
        trend = (days - epoch_days(train_df[time_col]).mean()) / 100
        return np.column_stack(
            [np.ones_like(days), trend, *np.sin(angles), *np.cos(angles)]
        )

    return (
        build_design_matrix(predict_df)
        @ np.linalg.lstsq(build_design_matrix(train_df), train_df.y, rcond=1e-10)[0]
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_fits_like_least_squares(
    history: pd.DataFrame, seasonalities=DAILY_SEASONS, time_col: str = "ds"
) -> None:
    baseline_rmse = rmse(
        history.y - predict_least_squares(history, history, seasonalities, time_col)
    )
    assert (
        rmse(history.y - history.yhat)
        <= 1.02 * baseline_rmse + 0.001 * history.y.abs().mean()
    )


def assert_valid_intervals(forecast: pd.DataFrame) -> None:
    assert np.isfinite(forecast[["yhat", "yhat_lower", "yhat_upper"]]).all(axis=None)
    assert forecast.yhat.between(forecast.yhat_lower, forecast.yhat_upper).all()


def coverage(forecast: pd.DataFrame) -> float:
    forecast = forecast.dropna(subset="y")
    return forecast.y.between(forecast.yhat_lower, forecast.yhat_upper).mean()


def split_and_clean(
    totals: pd.DataFrame, horizon: int = 10
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split one series into cleaned training history and holdout (pandas reference implementation)."""
    totals = totals.sort_values("ds")
    split_index = max(len(totals) - horizon, 0)
    training = totals.iloc[:split_index].dropna(subset="y")
    if training.empty:
        return training, totals.iloc[split_index:]
    q1, q3 = np.quantile(training.y, [0.25, 0.75], method="inverted_cdf")
    return (
        training[(training.y > 0) & (training.y <= q3 + 1.5 * (q3 - q1))],
        totals.iloc[split_index:],
    )


def linear_baseline_mae(history: pd.DataFrame, holdout: pd.DataFrame) -> float:
    return (holdout.y - predict_least_squares(history, holdout)).abs().mean()


def median_relative_mae(store_mae: pd.Series, frame) -> float:
    """Return the median ratio of model MAE to linear baseline MAE across stores with a long history."""
    baseline = (
        frame("linear_trend_holdout")
        .query("n_history >= @LONG_HISTORY")
        .set_index("store")
    )
    return (store_mae.reindex(baseline.index) / baseline.mae).fillna(np.inf).median()


def mae_by_store(predictions: pd.DataFrame) -> pd.Series:
    return (predictions.y - predictions.yhat).abs().groupby(predictions.store).mean()


def rmse_by_store(predictions: pd.DataFrame) -> pd.Series:
    return ((predictions.y - predictions.yhat) ** 2).groupby(
        predictions.store
    ).mean() ** 0.5


def test_model_rows_are_consistent_with_training_history(frame, any_chain):
    models = frame("fit_additive_models", any_chain)
    histories = frame("prepare_training_history", any_chain)
    in_sample = frame("forecast_all_stores", any_chain).query("not is_future")
    assert set(models.store) == set(
        histories.store.value_counts().loc[lambda n: n >= 2].index
    )
    for model in models.itertuples():
        history = in_sample[in_sample.store == model.store].sort_values("ds")
        days = epoch_days(history.ds)
        assert list(pd.to_datetime(model.history_ds)) == sorted(
            histories.ds[histories.store == model.store]
        )
        assert (model.first_ds, model.last_ds) == (history.ds.min(), history.ds.max())
        assert (model.n_history, model.y_scale) == (len(history), history.y.max())
        assert [
            len(weights) for weights in (model.yearly, model.weekly, model.daily)
        ] == [20, 6, 8]
        assert (
            len(model.changepoints)
            == len(model.deltas)
            == min(25, max(int(0.8 * len(history)) - 1, 0))
        )
        assert (np.diff(model.changepoints) > 0).all() and model.sigma > 0
        assert (
            model.changepoints
            <= (days[int(0.8 * len(days)) - 1] - days[0]) / np.ptp(days)
        ).all()
        if len(history) >= LONG_HISTORY:
            assert_fits_like_least_squares(history)
            train_rmse = rmse(history.y - history.yhat)
            assert (
                abs(model.y_scale * model.sigma - train_rmse)
                <= 0.1 * train_rmse + 0.001 * history.y.mean()
            )


def test_forecast_covers_history_and_ten_day_horizon(frame, any_chain):
    forecast = frame("forecast_all_stores", any_chain)
    dates = (
        frame("future_dates", any_chain)
        .groupby("store")
        .filter(lambda group: len(group) >= 12)
    )
    merged = forecast.merge(dates, on=["store", "ds"], how="outer", validate="1:1")
    assert_valid_intervals(merged)
    assert (merged.is_future == (merged.lead_days > 0)).all() and (
        merged.is_future == merged.y.isna()
    ).all()


def test_interval_coverage_in_sample_and_out_of_sample(frame):
    forecast = (
        frame("forecast_all_stores")
        .groupby("store")
        .filter(lambda group: group.y.count() >= LONG_HISTORY)
    )
    future = (
        forecast.query("is_future")
        .drop(columns="y")
        .merge(frame("daily_store_totals"), on=["store", "ds"])
    )
    assert 0.92 <= coverage(forecast) <= 0.98
    assert coverage(future) >= 0.7


def test_single_store_forecast_matches_all_stores_forecast(frame):
    single_store = frame("forecast_single_store").sort_values("ds")
    expected = frame("forecast_all_stores").query("store == 1").sort_values("ds")
    columns = ["y", "yhat", "yhat_lower", "yhat_upper"]
    np.testing.assert_array_equal(single_store[columns], expected[columns])
    np.testing.assert_allclose(
        single_store.trend
        + single_store.yearly
        + single_store.weekly
        + single_store.daily,
        single_store.yhat,
    )
    assert (
        single_store.weekly.groupby(single_store.ds.dt.weekday).agg(np.ptp).max() < 1e-7
        and single_store.daily.nunique() == 1
    )
    assert 0.9 <= coverage(single_store) <= 0.99


def test_holdout_scores_cover_every_store(frame, any_chain):
    scores = frame("evaluate_holdout", any_chain).set_index("store")
    assert set(scores.index) == set(frame("daily_store_totals", any_chain).store)
    for store, totals in frame("daily_store_totals", any_chain).groupby("store"):
        history, holdout = split_and_clean(totals)
        score = scores.loc[store]
        is_fitted = len(history) >= 2
        assert (score.status, score.n_history) == (
            "ok" if is_fitted else "too_short",
            len(history),
        )
        assert score.n_test == (holdout.y.count() if is_fitted else 0)
        assert score.mae <= score.rmse < np.inf if score.n_test else np.isnan(score.mae)


def test_additive_model_beats_linear_baseline(frame):
    assert (
        median_relative_mae(frame("evaluate_holdout").set_index("store").mae, frame)
        <= 0.85
    )


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        ("smoothing_forecast", 0.85),
        ("arima_forecast", 0.9),
        ("pooled_lag_forecast", 0.85),
        ("recurrent_network_forecast", 0.85),
    ],
)
def test_other_model_families_beat_linear_baseline(frame, job, limit):
    assert median_relative_mae(mae_by_store(frame(job)), frame) <= limit


@pytest.mark.parametrize(
    ("job", "min_history"),
    [
        ("smoothing_forecast", 14),
        ("arima_forecast", 60),
        ("pooled_lag_forecast", 1),
        ("recurrent_network_forecast", 1),
    ],
)
def test_other_model_families_predict_full_holdout_given_enough_history(
    frame, any_chain, job, min_history
):
    history_counts = frame("prepare_training_history", any_chain).store.value_counts()
    holdout = frame("train_holdout_split", any_chain).query("subset == 'holdout'")
    expected = holdout[
        holdout.store.isin(history_counts.index[history_counts >= min_history])
    ].set_index(["store", "ds"])
    predictions = frame(job, any_chain).set_index(["store", "ds"])
    pd.testing.assert_series_equal(predictions.y.sort_index(), expected.y.sort_index())
    assert np.isfinite(predictions.yhat).all()


def reference_holt_winters(
    history: pd.DataFrame, alpha: float, beta: float, gamma: float
):
    y_by_day = dict(zip(epoch_days(history.ds).astype(int).tolist(), history.y))
    level, trend, seasonal, sse = history.y.iloc[:7].mean(), 0.0, [0.0] * 7, 0.0
    for day in range(min(y_by_day), max(y_by_day) + 1):
        error = (
            y_by_day[day] - (level + trend + seasonal[day % 7])
            if day in y_by_day
            else 0.0
        )
        level, trend, sse = (
            level + trend + alpha * error,
            trend + beta * error,
            sse + error**2,
        )
        seasonal[day % 7] += gamma * error
    return (
        sse,
        lambda day: level + (day - max(y_by_day)) * trend + seasonal[int(day) % 7],
    )


def test_smoothing_matches_holt_winters_reference_and_minimizes_sse(frame, any_chain):
    histories = (
        frame("prepare_training_history", any_chain).sort_values("ds").groupby("store")
    )
    for store, forecast in frame("smoothing_forecast", any_chain).groupby("store"):
        history = histories.get_group(store)
        fit = forecast.iloc[0]
        sse, predict = reference_holt_winters(history, fit.alpha, fit.beta, fit.gamma)
        assert fit.sse == pytest.approx(sse)
        assert list(forecast.yhat) == pytest.approx(
            [predict(day) for day in epoch_days(forecast.ds)]
        )
        for smoothing_params in itertools.product(
            (0.1, 0.2, 0.4), (0, 0.001), (0.03, 0.1)
        ):
            assert sse <= reference_holt_winters(history, *smoothing_params)[0] * (
                1 + 1e-9
            )


def test_arima_matches_reference_recursion(frame, any_chain):
    histories = frame("prepare_training_history", any_chain).groupby("store")
    for store, forecast in frame("arima_forecast", any_chain).groupby("store"):
        interpolated = (
            histories.get_group(store)
            .set_index("ds")
            .y.resample("D")
            .mean()
            .interpolate()
        )
        fit = forecast.iloc[0]
        assert fit.d in (0, 1) and 1 <= len(fit.ar) <= 14 and len(fit.ma) <= 7
        lead_days, ar, ma = (
            (forecast.ds - interpolated.index[-1]).dt.days.to_numpy(),
            fit.ar.tolist(),
            fit.ma.tolist(),
        )
        differenced, residuals, intercept = (
            np.diff(interpolated, fit.d).tolist(),
            {},
            fit.c,
        )
        n_observed = len(differenced)
        for t in range(len(ar), n_observed + lead_days.max()):
            prediction = intercept + sum(
                weight * differenced[t - lag] for lag, weight in enumerate(ar, 1)
            )
            prediction += sum(
                weight * residuals.get(t - lag, 0.0) for lag, weight in enumerate(ma, 1)
            )
            if t < n_observed:
                residuals[t] = differenced[t] - prediction
            else:
                differenced.append(prediction)
        expected = (
            interpolated.iloc[-1] + np.cumsum(differenced[n_observed:])
            if fit.d
            else np.array(differenced[n_observed:])
        )
        np.testing.assert_allclose(
            forecast.yhat, expected[lead_days - 1], rtol=1e-8, atol=1e-7
        )


def test_next_days_forecast_extrapolates_full_series(frame):
    forecast = frame("forecast_next_days")
    is_plausible = []
    assert_valid_intervals(forecast)
    for store, totals in frame("daily_store_totals").groupby("store"):
        history = split_and_clean(totals, horizon=0)[0]
        future = forecast[forecast.store == store].sort_values("ds")
        assert list(future.lead_days) == (
            list(range(1, 11)) if len(history) >= 2 else []
        )
        assert ((future.ds - totals.ds.max()).dt.days == future.lead_days).all() and (
            future.n_history == len(history)
        ).all()
        if len(history) >= LONG_HISTORY:
            level_and_variance_ok = (
                abs(future.yhat.mean() / history.y.tail(28).mean() - 1) <= 0.12
                and future.yhat.std() > 0
            )
            is_plausible.append(
                level_and_variance_ok
                and np.corrcoef(
                    future.yhat, predict_least_squares(history, future, DAILY_SEASONS)
                )[0, 1]
                >= 0.9
            )
    assert np.mean(is_plausible) >= 0.5


def test_department_models_beat_linear_baseline(frame, chain):
    query = """SELECT store, dept, date AS ds, CASE WHEN isfinite(sum(sales)) THEN sum(sales) END AS y
                   FROM sales_ledger WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""
    totals = (
        run_sql(query, chain).to_pandas(date_as_object=False).fillna({"dept": "(none)"})
    )
    forecast = frame("department_forecasts").fillna({"dept": "(none)"})
    assert_valid_intervals(forecast)
    forecasts_by_key = dict(list(forecast.groupby(["store", "dept"])))
    beats_baseline = []
    for key, series in totals.groupby(["store", "dept"]):
        history, holdout = split_and_clean(series)
        if len(history) >= 2:
            dept_forecast = forecasts_by_key.pop(key)
            assert (
                sorted(dept_forecast.ds) == list(holdout.ds)
                and (dept_forecast.n_history == len(history)).all()
            )
        if len(history) >= LONG_HISTORY:
            beats_baseline.append(
                (dept_forecast.y - dept_forecast.yhat).abs().mean()
                <= 0.9 * linear_baseline_mae(history, holdout)
            )
    assert not forecasts_by_key and np.mean(beats_baseline) >= 0.5


def test_chain_total_is_forecast_as_single_series(frame):
    history, _ = split_and_clean(
        frame("daily_store_totals").groupby("ds", as_index=False).y.sum(min_count=1)
    )
    forecast = frame("chain_total_forecast").sort_values("ds")
    assert_valid_intervals(forecast)
    np.testing.assert_allclose(forecast.y, [*history.y, *[np.nan] * 10])
    assert_fits_like_least_squares(forecast.dropna())
    assert 0.9 <= coverage(forecast) <= 0.99
    assert forecast.yhat.tail(10).mean() == pytest.approx(
        history.y.tail(28).mean(), rel=0.25
    )


def test_hourly_model_captures_daily_and_weekly_seasonality(frame):
    forecast = frame("hourly_forecast")
    seasonalities = ((1, 4), (7, 3))
    is_correlated = []
    assert_valid_intervals(forecast)
    assert dict(forecast.store.value_counts() - 240) == dict(
        frame("hourly_sales_grid")
        .store.value_counts()
        .loc[lambda n_hours: n_hours >= 48]
    )
    for _, store_forecast in forecast.sort_values("hour_start").groupby("store"):
        history = store_forecast.iloc[:-240]
        future = store_forecast.iloc[-240:]
        assert (
            store_forecast.hour_start.diff().dropna() == pd.Timedelta(hours=1)
        ).all() and future.y.isna().all()
        if len(history) >= 336:
            assert_fits_like_least_squares(history, seasonalities, "hour_start")
            is_correlated.append(
                np.corrcoef(
                    future.yhat,
                    predict_least_squares(history, future, seasonalities, "hour_start"),
                )[0, 1]
                >= 0.9
            )
    assert np.mean(is_correlated) >= 0.5


def test_weekly_model_extrapolates_weekly_means(frame):
    history = frame("prepare_training_history")
    weekly_means = history.groupby(
        ["store", history.ds.dt.to_period("W").dt.start_time]
    ).y.mean()
    forecast = frame("weekly_forecast").sort_values("week_start")
    within_tolerance = []
    assert np.isfinite(forecast.yhat).all()
    for store, store_forecast in forecast.groupby("store"):
        weekly_history = store_forecast.iloc[:-10]
        future = store_forecast.iloc[-10:]
        np.testing.assert_allclose(weekly_history.y, weekly_means[store])
        assert list(
            (future.week_start - weekly_means[store].index[-1]).dt.days
        ) == list(range(7, 71, 7))
        if len(weekly_history) >= 104:
            assert_fits_like_least_squares(
                weekly_history, ((365.25, 10),), "week_start"
            )
            within_tolerance.append(
                abs(future.yhat.mean() / weekly_history.y.tail(10).mean() - 1) <= 0.15
            )
    assert np.mean(within_tolerance) >= 0.5


def test_holiday_and_promotion_regressors_improve_in_sample_fit(frame):
    forecast = frame("holiday_promotion_forecast")
    history = (
        forecast.query("not is_holdout")
        .groupby("store")
        .filter(lambda group: len(group) >= LONG_HISTORY)
    )
    baseline = frame("forecast_all_stores").dropna()
    assert (rmse_by_store(history) / rmse_by_store(baseline)).median() <= 0.95
    assert (history.groupby("store").promo_effect.sum() > 0).mean() >= 0.8


def test_holiday_and_promotion_effects_are_zero_on_other_days(frame, any_chain):
    features = frame("holiday_promotion_features", any_chain)
    merged = frame("holiday_promotion_forecast", any_chain).merge(
        features, on=["store", "ds"], validate="1:1"
    )
    assert (
        len(merged) == len(frame("forecast_all_stores", any_chain))
        and np.isfinite(merged.yhat).all()
    )
    np.testing.assert_allclose(
        merged.base + merged.holiday_effect + merged.promo_effect, merged.yhat
    )
    assert (merged.holiday_effect[~merged.is_holiday] == 0).all() and (
        merged.promo_effect[merged.discount == 0] == 0
    ).all()


def test_comparison_matches_per_family_rmse_and_breaks_ties_by_simplicity(
    frame, any_chain
):
    comparison = (
        frame("compare_models_per_store", any_chain).set_index("store").sort_index()
    )
    expected = {
        "line": frame("linear_trend_holdout", any_chain).set_index("store").rmse,
        "additive": frame("evaluate_holdout", any_chain)
        .set_index("store")
        .rmse.dropna(),
    }
    for family, job in (
        ("naive", "seasonal_naive_forecast"),
        ("weekday", "weekday_trend_forecast"),
    ):
        expected[family] = rmse_by_store(frame(job, any_chain))
    assert list(comparison.index) == sorted(expected["additive"].index)
    for family, errors in expected.items():
        np.testing.assert_allclose(
            comparison[f"rmse_{family}"], errors[comparison.index], atol=1e-7
        )
    errors = comparison.filter(like="rmse_")
    assert (
        "rmse_" + comparison.best
        == errors.le(errors.min(axis=1) + 1e-6, axis=0).idxmax(axis=1)
    ).all()


def test_tuning_selects_hyperparameters_with_lowest_validation_rmse(frame, any_chain):
    trials = frame("tune_additive_models", any_chain)
    scores = frame("evaluate_holdout", any_chain).set_index("store")
    assert (
        set(trials.store) == set(scores.index[scores.n_history >= 30])
        and np.isfinite(trials.validation_rmse).all()
    )
    ranked_trials = trials.sort_values(
        ["validation_rmse", "changepoint_scale", "seasonality_scale"]
    )
    for store, store_trials in ranked_trials.groupby("store"):
        assert list(store_trials.chosen) == [True] + [False] * 5
        assert (
            list(store_trials.holdout_mae.notna())
            == [scores.n_test[store] > 0] + [False] * 5
        )
        if (
            store_trials.changepoint_scale.iloc[0],
            store_trials.seasonality_scale.iloc[0],
        ) == (0.05, 10):
            assert store_trials.holdout_mae.iloc[0] == pytest.approx(
                scores.mae[store], nan_ok=True
            )


def test_tuned_models_beat_linear_baseline(frame):
    best_trials = frame("tune_additive_models").query("chosen").set_index("store")
    assert median_relative_mae(best_trials.holdout_mae, frame) <= 0.85


def test_backtest_cleans_and_scores_each_fold_independently(frame):
    folds = frame("rolling_origin_backtest").set_index(["store", "fold"])
    beats_baseline = []
    for store, totals in frame("daily_store_totals").sort_values("ds").groupby("store"):
        for fold in range(1, 6):
            history, holdout = split_and_clean(
                totals.iloc[: max(len(totals) - 10 * (fold - 1), 0)]
            )
            assert ((store, fold) in folds.index) == (len(history) >= 2)
            if len(history) >= 2:
                row = folds.loc[store, fold]
                assert (row.n_history, row.last_ds, row.n_test) == (
                    len(history),
                    history.ds.max(),
                    holdout.y.count(),
                )
            if len(history) >= LONG_HISTORY:
                beats_baseline.append(
                    row.mae <= 0.85 * linear_baseline_mae(history, holdout)
                )
    first_fold = folds.xs(1, level="fold")
    np.testing.assert_allclose(
        first_fold.rmse,
        frame("evaluate_holdout").set_index("store").rmse[first_fold.index],
    )
    assert np.mean(beats_baseline) >= 0.5


def test_sparse_shipment_mae_is_comparable_to_linear_baseline(frame, chain):
    query = """SELECT l_suppkey AS supplier, l_shipdate::DATE AS ds, sum(l_quantity) AS y FROM lineitem
                   WHERE supplier IS NOT NULL AND ds IS NOT NULL GROUP BY ALL"""
    scores = frame("evaluate_supplier_shipments").set_index("supplier")
    within_tolerance = []
    for supplier, totals in (
        run_sql(query, chain).to_pandas(date_as_object=False).groupby("supplier")
    ):
        history, holdout = split_and_clean(totals)
        assert (scores.n_history[supplier], scores.n_test[supplier]) == (
            len(history),
            holdout.y.count(),
        )
        within_tolerance.append(
            scores.mae[supplier] <= 1.15 * linear_baseline_mae(history, holdout)
        )
    assert len(within_tolerance) == len(scores) and np.mean(within_tolerance) >= 0.5


def test_every_supplier_with_a_model_gets_a_forecast(frame):
    forecast = frame("forecast_supplier_shipments")
    scores = frame("evaluate_supplier_shipments").query("status == 'ok'")
    assert_valid_intervals(forecast)
    assert dict(forecast.supplier.value_counts() - 10) == dict(
        zip(scores.supplier, scores.n_history)
    )
    assert coverage(forecast) >= 0.92


def test_holdout_period_predictions_reproduce_holdout_scores(frame, any_chain):
    predictions = frame("holdout_period_predictions", any_chain)
    scores = (
        frame("evaluate_holdout", any_chain)
        .query("status == 'ok'")
        .set_index("store")
        .sort_index()
    )
    holdout_starts = (
        frame("train_holdout_split", any_chain)
        .query("subset == 'holdout'")
        .groupby("store")
        .ds.min()
    )
    assert_valid_intervals(predictions)
    assert not predictions.duplicated(["store", "ds"]).any()
    pd.testing.assert_series_equal(
        predictions.groupby("store").ds.min(), holdout_starts[scores.index]
    )
    np.testing.assert_allclose(mae_by_store(predictions), scores.mae, atol=1e-9)


def test_best_family_forecast_uses_family_selected_by_comparison(frame, any_chain):
    forecast = frame("best_family_forecast", any_chain)
    best_family_by_store = (
        frame("compare_models_per_store", any_chain).set_index("store").best
    )
    assert (forecast.store.value_counts() == 10).all() and np.isfinite(
        forecast.yhat
    ).all()
    assert (
        forecast.family == forecast.store.map(best_family_by_store).fillna("naive")
    ).all()
    additive = forecast.query("family == 'additive'").merge(
        frame("forecast_next_days", any_chain), "left", ["store", "ds"]
    )
    np.testing.assert_allclose(additive.yhat_x, additive.yhat_y)
