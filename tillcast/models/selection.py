"""Model selection: compare model families, tune the additive model's priors and backtest it."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lag,
    least,
    lit,
    row_number,
    size,
    struct,
    weekday,
    when,
)

from tillcast.functions.seasonality import WEEKLY
from tillcast.models.additive import (
    DEFAULT_CONFIG,
    MIN_HISTORY,
    PRIOR_SCALES,
    AdditiveConfig,
    fit_packed,
)
from tillcast.models.baselines import (
    with_seasonal_naive,
    with_straight_line,
    with_weekday_trend,
)
from tillcast.models.forecasting import score_holdout
from tillcast.models.packing import pack_series
from tillcast.models.prediction import predict_at
from tillcast.operators.cleaning import DEFAULT_OUTLIER_RULE, OutlierRule, label_days
from tillcast.operators.evaluation import evaluate
from tillcast.operators.series import time_ordered_window, series_window
from tillcast.operators.skew import null_safe_join, repartition_by_keys
from tillcast.operators.splitting import HORIZON, rolling_origin_folds
from tillcast.operators.timeline import repeat_daily, with_future_days
from tillcast.sources.scratch import materialize

# Candidate model families, simplest first. Ties within the RMSE tolerance go to the simplest family.
BASELINES = {
    "naive": with_seasonal_naive,
    "line": with_straight_line,
    "weekday": with_weekday_trend,
}
FAMILIES = (*BASELINES, "additive")
RMSE_TIE_TOLERANCE = 1e-6

# Every baseline is a linear trend plus weekly seasonality, so this many consecutive predictions fully determine it.
PROBE_DAYS = 8

CHANGEPOINT_SCALES = (0.005, 0.05, 0.5)
SEASONALITY_SCALES = (0.1, 10.0)
MIN_TUNING_ROWS = 20


def _fit_families(
    days: DataFrame, keys: Sequence[str], config: AdditiveConfig, *extra_cols: str
) -> DataFrame:
    """Fit the additive model to every series, packing each baseline's prediction with every day."""
    for family, add_prediction in BASELINES.items():
        days = add_prediction(days, keys, f"yhat_{family}")
    return fit_packed(
        pack_series(
            days, keys, [*(f"yhat_{family}" for family in BASELINES), *extra_cols]
        ),
        config,
    )


def _predict_fitted_families(
    fitted: DataFrame, keys: Sequence[str], min_history: int
) -> DataFrame:
    predictions = predict_at(fitted.filter(col("n_history") >= min_history), "holdout")
    yhat_cols = [col(f"yhat_{family}").alias(family) for family in FAMILIES]
    return predictions.withColumnRenamed("yhat", "yhat_additive").unpivot(
        [*keys, "ds", "y"], yhat_cols, "family", "yhat"
    )


def predict_holdout_by_family(
    days: DataFrame,
    keys: Sequence[str],
    config: AdditiveConfig = DEFAULT_CONFIG,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Predict the holdout with each ``family``, all trained on the same history of at least ``min_history`` rows."""
    return _predict_fitted_families(
        _fit_families(days, keys, config), keys, min_history
    )


def select_best_family(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot per-family scores to one row per series, with each family's RMSE and the ``best`` family."""
    rmse_cols = {family: f"rmse_{family}" for family in FAMILIES}
    pivoted = scores.groupBy(*keys).agg(
        F.max("n_test").alias("n_test"),
        *[
            F.max(when(col("family") == family, col("rmse"))).alias(name)
            for family, name in rmse_cols.items()
        ],
    )
    min_rmse = least(*rmse_cols.values())
    candidates = [
        when(col(name) - min_rmse <= RMSE_TIE_TOLERANCE, family)
        for family, name in rmse_cols.items()
    ]
    return pivoted.withColumn("best", coalesce(*candidates))


def _baseline_coefficients(family: str) -> dict[str, Column]:
    """Return the additive model coefficients that exactly reproduce a fitted baseline's predictions.

    An intercept and three Fourier pairs can represent any seven weekday values. ``sigma`` comes from the
    in-sample residuals, which for the naive family are the differences from the previous same weekday.
    """
    yhat = f"p.yhat_{family}"
    probes = f"slice(holdout, -{PROBE_DAYS}, {PROBE_DAYS})"
    slope = f"((get({probes}, 7).yhat_{family} - get({probes}, 0).yhat_{family}) / 7)"

    def detrended_mean_sql(weight: str) -> str:
        detrended = f"({yhat} - {slope} * datediff(p.ds, first_ds))"
        return f"aggregate(slice(holdout, -7, 7), 0D, (sum, p) -> sum + {detrended} * {weight}) / 7"

    angle = "2 * pi() * pmod(unix_date(p.ds), 7) / 7"
    weekly_terms = [
        f"2 * {fn}({harmonic} * {angle})"
        for harmonic in range(1, WEEKLY.order + 1)
        for fn in ("sin", "cos")
    ]
    residual = f"coalesce(p.y - {'p.y_before' if family == 'naive' else yhat}, 0D)"
    return {
        "y_scale": lit(1.0),
        "k": expr(f"{slope} * datediff(last_ds, first_ds)"),
        "m": expr(detrended_mean_sql("1")),
        "sigma": expr(
            f"sqrt(aggregate(history, 0D, (sum, p) -> sum + pow({residual}, 2)) / (n_history - 1))"
        ),
        "weekly": array(*[expr(detrended_mean_sql(term)) for term in weekly_terms]),
        **dict.fromkeys(
            ["changepoints", "deltas", "yearly", "daily", "left_out"], array()
        ),
        "converged": lit(True),
    }


def fit_best_family(
    days: DataFrame, keys: Sequence[str], config: AdditiveConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit every family to labelled days, and keep the ``family`` with the best holdout RMSE for each series.

    The output format matches :func:`~tillcast.models.additive.fit_packed`, so any family can be
    registered and served like an additive model. A series with no holdout value gets status 'too_short'.
    """
    is_last_day = col("ds") == F.max("ds").over(series_window(keys))
    probe_overrides = {
        "y": "if(days_on = 0, y, NULL)",
        "is_history": "is_history AND days_on = 0",
    }
    padded = repeat_daily(
        days, when(is_last_day, PROBE_DAYS + 1).otherwise(1)
    ).withColumns(
        {
            **{name: expr(sql) for name, sql in probe_overrides.items()},
            "is_holdout": expr("is_holdout OR days_on > 0"),
        }
    )
    lagged_y = [
        lag("y").over(time_ordered_window([*keys, "is_history", *extra_keys]))
        for extra_keys in (["weekday"], [])
    ]
    padded = padded.withColumn("weekday", weekday("ds")).withColumn(
        "y_before", coalesce(*lagged_y)
    )
    fitted = materialize(_fit_families(padded, keys, config, "y_before"))

    scores = evaluate(
        _predict_fitted_families(fitted, keys, MIN_HISTORY),
        [*keys, "family"],
        count_as="n_test",
    )
    best_families = select_best_family(scores.filter("n_test > 0"), keys).select(
        *keys, col("best").alias("family")
    )
    models = null_safe_join(fitted, best_families, keys, "left")
    for family in BASELINES:
        is_best, coefficients = (
            col("family") == family,
            _baseline_coefficients(family).items(),
        )
        models = models.withColumns(
            {
                name: when(is_best, value).otherwise(col(name))
                for name, value in coefficients
            }
        )
    return models.withColumn("status", expr("if(family IS NULL, 'too_short', status)"))


def forecast_with_best_family(
    totals: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Forecast the next ``horizon`` days of each series with the ``family`` that scored best on its holdout.

    The selected family is refitted with no holdout. Series too short for a comparison fall back to
    the simplest family.
    """
    # Each series is modelled twice: as is for selection, and with empty future days as its holdout for the forecast.
    padded = with_future_days(
        repartition_by_keys(totals.select(*keys, "ds", "y"), keys), keys, horizon
    )
    duplicated = padded.withColumn(
        "is_trial", expr("explode(if(lead_days = 0, array(true, false), array(false)))")
    )
    trial_keys = [*keys, "is_trial"]
    predictions = materialize(
        predict_holdout_by_family(
            label_days(duplicated, trial_keys, horizon), trial_keys, min_history=1
        )
    )

    scores = evaluate(
        predictions.filter("is_trial"), [*keys, "family"], count_as="n_test"
    )
    best_families = select_best_family(scores, keys).select(*keys, "best")
    candidates = null_safe_join(
        predictions.filter("NOT is_trial"), best_families, keys, "left"
    )
    forecast = candidates.filter(col("family") == coalesce("best", lit(FAMILIES[0])))
    return forecast.select(*keys, "ds", "family", "yhat")


def tune_priors(
    packed: DataFrame,
    keys: Sequence[str],
    validation_rows: int = HORIZON,
    changepoint_scales: Sequence[float] = CHANGEPOINT_SCALES,
    seasonality_scales: Sequence[float] = SEASONALITY_SCALES,
) -> DataFrame:
    """Grid search the prior scales, returning one row per series and pair with the best marked ``chosen``.

    Each pair is fitted without the last ``validation_rows`` of the history and validated on them.
    Only the best pair is then refitted to the full history and scored on the holdout.
    """
    trial_keys = [*keys, *PRIOR_SCALES]
    grid = [
        struct(
            *[lit(float(scale)).alias(name) for name, scale in zip(PRIOR_SCALES, pair)]
        )
        for pair in itertools.product(changepoint_scales, seasonality_scales)
    ]
    packed = materialize(
        packed.filter(col("n_history") >= MIN_TUNING_ROWS + validation_rows)
    )
    trials = packed.select(
        *keys,
        "n_history",
        F.slice("history", 1, size("history") - validation_rows).alias("history"),
        F.slice("history", -validation_rows, validation_rows).alias("holdout"),
        inline(array(*grid)),
    )
    validation_scores = score_holdout(fit_packed(trials), trial_keys).select(
        *trial_keys, col("rmse").alias("validation_rmse")
    )
    rank = row_number().over(
        series_window(keys).orderBy("validation_rmse", *PRIOR_SCALES)
    )
    ranked = materialize(validation_scores.withColumn("chosen", rank == 1))

    best_trials = repartition_by_keys(
        null_safe_join(packed, ranked.filter("chosen").select(*trial_keys), keys), keys
    )
    holdout_scores = score_holdout(fit_packed(best_trials), trial_keys).select(
        *trial_keys, col("mae").alias("holdout_mae")
    )
    return null_safe_join(ranked, holdout_scores, trial_keys, "left")


def backtest(
    totals: DataFrame,
    keys: Sequence[str],
    n_folds: int = 5,
    horizon: int = HORIZON,
    config: AdditiveConfig = DEFAULT_CONFIG,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
) -> DataFrame:
    """Run a rolling-origin backtest of the additive model, recomputing fences and refitting for each ``fold``."""
    fold_keys = [*keys, "fold"]
    days = label_days(
        rolling_origin_folds(repartition_by_keys(totals, keys), keys, n_folds, horizon),
        fold_keys,
        horizon,
        rule,
    )
    return score_holdout(
        fit_packed(pack_series(days, fold_keys), config).filter("status = 'ok'"),
        [*fold_keys, "last_ds"],
    )
