"""Fit an additive model (piecewise-linear trend plus Fourier seasonality) to each series."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, size, when
from pyspark.sql.types import StringType

from tillcast.functions.numeric import finite_or_null
from tillcast.functions.seasonality import DAILY, SEASONALITIES, WEEKLY, YEARLY
from tillcast.models.kernels.additive import fit_series
from tillcast.models.kernels.batches import iter_series
from tillcast.models.packing import (
    label_all_as_history,
    last_history_date,
    pack_series,
    make_struct_udf,
)
from tillcast.models.prediction import COEFFICIENTS
from tillcast.operators.skew import repartition_by_keys

# Fitting a line requires at least two observations.
MIN_HISTORY = 2

# Settings that can be overridden per row.
PRIOR_SCALES = ("changepoint_scale", "seasonality_scale")

_FIT_SCHEMA = """y_scale double, k double, m double, sigma double, changepoints array<double>, deltas array<double>,
    yearly array<double>, weekly array<double>, daily array<double>, effects map<string, double>, converged boolean,
    left_out array<string>"""


@dataclass(frozen=True)
class AdditiveConfig:
    """Hyperparameters of the additive model.

    ``yearly``, ``weekly`` and ``daily`` set each seasonality's Fourier order; 0 disables it.
    Up to ``changepoints`` changepoints are placed in the first ``changepoint_range`` fraction of the
    history. The ``*_scale`` fields are prior scales: smaller values regularise more strongly.
    """

    yearly: int = YEARLY.order
    weekly: int = WEEKLY.order
    daily: int = DAILY.order
    changepoints: int = 25
    changepoint_range: float = 0.8
    trend_scale: float = 5.0
    changepoint_scale: float = 0.05
    seasonality_scale: float = 10.0

    def __post_init__(self) -> None:
        if min(self.yearly, self.weekly, self.daily, self.changepoints) < 0:
            raise ValueError("Numbers of waves and changepoints cannot be negative.")
        if min(self.trend_scale, self.changepoint_scale, self.seasonality_scale) <= 0:
            raise ValueError("Prior scales must be positive.")
        if not 0 < self.changepoint_range < 1:
            raise ValueError("The changepoint range must lie between 0 and 1.")


DEFAULT_CONFIG = AdditiveConfig()


def prepare_regressor(df: DataFrame, name: str) -> Column:
    """Cast a regressor to double, replacing null and non-finite values with 0. String columns are unchanged."""
    if isinstance(df.schema[name].dataType, StringType):
        return col(name)
    return coalesce(finite_or_null(col(name).cast("double")), lit(0.0)).alias(name)


def fit_packed(
    packed_df: DataFrame,
    config: AdditiveConfig = DEFAULT_CONFIG,
    regressors: Sequence[str] = (),
    per_day: int = 0,
) -> DataFrame:
    """Fit each packed series, adding its coefficients, ``status``, ``converged``, ``left_out`` and ``settings``.

    Series too short to fit are retained with status 'too_short' and null coefficients. Columns
    named ``changepoint_scale`` or ``seasonality_scale`` override the config per row.
    ``regressors`` lists packed fields whose coefficients are stored in the ``effects`` map. If ``per_day``
    is set, each history is treated as a regular grid with that many points per day, with gaps filled with 0.
    """
    if per_day and regressors:
        raise ValueError(
            "A grid has no regressors at the points that its history lacks."
        )
    periods = {season.name: season.period for season in SEASONALITIES}

    def fit_single_series(series: dict, options: dict) -> dict | None:
        if len(series["y"]) < MIN_HISTORY:
            return None
        seasons = [
            (name, period, options.pop(name)) for name, period in periods.items()
        ]
        regressor_values = {name: series[name] for name in regressors}
        return fit_series(
            series["ds"],
            series["y"],
            regressor_values,
            seasons=seasons,
            per_day=per_day,
            **options,
        )

    def fit_batch(histories: pa.Array, settings: pa.Array) -> list[dict | None]:
        return [
            fit_single_series(series, json.loads(settings_json))
            for series, settings_json in zip(
                iter_series(histories), settings.to_pylist()
            )
        ]

    setting_exprs = {
        name: (
            name
            if name in PRIOR_SCALES and name in packed_df.columns
            else f"{value} AS {name}"
        )
        for name, value in asdict(config).items()
    }
    fitted_df = packed_df.withColumn(
        "settings", expr(f"to_json(struct({', '.join(setting_exprs.values())}))")
    )
    fitted_df = fitted_df.withColumn(
        "_fit", make_struct_udf(fit_batch, _FIT_SCHEMA)("history", "settings")
    )
    return fitted_df.select(
        *packed_df.columns,
        when(size("history") >= MIN_HISTORY, "ok")
        .otherwise("too_short")
        .alias("status"),
        expr("get(history, 0).ds").alias("first_ds"),
        last_history_date().alias("last_ds"),
        "_fit.*",
        "settings",
    )


def to_model_table(
    fitted_df: DataFrame, keys: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Return one model row per fitted series: the keys, ``n_history``, the coefficients and ``history_ds``."""
    history_dates = col("history.ds").alias("history_ds")
    return fitted_df.filter("status = 'ok'").select(
        *keys, "n_history", *COEFFICIENTS, history_dates, *extra_cols
    )


def fit_problems(fitted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the series with a fit ``problem``: 'too_short' (no model), 'not_converged' or 'simplified'.

    A simplified model omits the seasonalities or trend listed in ``left_out`` due to insufficient history.
    """
    problem = expr(
        """CASE WHEN status <> 'ok' THEN status WHEN NOT converged THEN 'not_converged'
                             WHEN size(left_out) > 0 THEN 'simplified' END"""
    )
    return fitted_df.select(
        *keys, "n_history", problem.alias("problem"), "left_out"
    ).filter("problem IS NOT NULL")


def fit(
    series_df: DataFrame, keys: Sequence[str], config: AdditiveConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit one model per series with at least two observations, without cleaning or a holdout split."""
    return to_model_table(
        fit_packed(
            pack_series(
                label_all_as_history(repartition_by_keys(series_df, keys)), keys
            ),
            config,
        ),
        keys,
    )
