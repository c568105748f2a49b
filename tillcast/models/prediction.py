"""Generate predictions from additive model coefficients using only column expressions.

Time ``t`` is scaled from 0 at ``first_ds`` to 1 at ``last_ds``. In units of ``y_scale``, the trend
is ``m + k t`` with the slope changing by ``deltas`` at ``changepoints``; ``yearly``, ``weekly`` and
``daily`` hold the Fourier coefficients; and ``sigma`` is the standard deviation of the noise.

Prediction intervals are Gaussian and computed without sampling. Beyond the history they widen by the
variance of future slope changes, assumed to be as frequent and as large as the historical ones. If no
width is given, the bounds use the model's ``interval_z`` z-score, falling back to a 95% interval.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DateType, StringType, StructType

from tillcast.functions.dates import future_dates, epoch_days
from tillcast.functions.numeric import as_column
from tillcast.functions.seasonality import (
    SEASONALITIES,
    Seasonality,
    fourier_sum,
    fourier_sums,
    season_angle,
)
from tillcast.operators.skew import null_safe_join
from tillcast.operators.splitting import HORIZON

COEFFICIENTS = (
    "first_ds",
    "last_ds",
    "y_scale",
    "k",
    "m",
    "sigma",
    "changepoints",
    "deltas",
    "yearly",
    "weekly",
    "daily",
)
COMPONENTS = ("trend", "yearly", "weekly", "daily", "additive_terms")
FORECAST_COLUMNS = ("ds", "yhat", "yhat_upper", "yhat_lower")
INTERVAL_WIDTH = 0.95


def normal_quantile(width: float) -> float:
    """Return the z-score of a two-sided normal interval with coverage probability ``width``."""
    if not 0 < width < 1:
        raise ValueError(f"The interval width must lie between 0 and 1, got {width}.")
    return NormalDist().inv_cdf(0.5 + width / 2)


def _bounds_for_z_score(z_score: Column) -> tuple[Column, Column]:
    margin = z_score * col("yhat_sd")
    return col("yhat") - margin, col("yhat") + margin


def prediction_interval(width: float) -> tuple[Column, Column]:
    """Return the lower and upper bounds around ``yhat`` with coverage probability ``width``."""
    return _bounds_for_z_score(lit(normal_quantile(width)))


def _with_model_constants(models: DataFrame) -> DataFrame:
    """Precompute the date-independent terms once per model."""
    return models.selectExpr(
        "*",
        "filter(arrays_zip(changepoints, deltas), bend -> bend.deltas <> 0) AS _bends",
        """2 * pow(aggregate(deltas, 0D, (total, delta) -> total + abs(delta)), 2)
           / (3 * greatest(size(deltas), 1)) AS _drift""",
    )


def _seasonality_columns(
    season: Seasonality, is_date_type: bool
) -> tuple[Column, Column]:
    """Return the expressions for a seasonality's precomputed ``_<name>_sums`` and its value at a point.

    At date granularity, weekly seasonality has only seven values and daily one, so these are precomputed.
    Other seasonalities are evaluated per point, unless the model has a non-default Fourier order.
    """
    name, period, order = season
    if is_date_type and period.is_integer():
        cycle_values = fourier_sums(name, f"sequence(0, {int(period) - 1})", period)
        return cycle_values, expr(f"get(_{name}_sums, pmod(int(_day), {int(period)}))")
    is_default_order = size(name) == 2 * order
    value = when(
        is_default_order, fourier_sum(name, f"_{name}_angle", order)
    ).otherwise(get(f"_{name}_sums", "_place"))
    return when(~is_default_order, fourier_sums(name, "_days", period)), value


def _evaluate_models(
    models: DataFrame, interval_width: float | None, keep_empty: bool = False
) -> DataFrame:
    """Evaluate each row's model at its ``_points``, replacing seasonal coefficients with their contributions.

    Higher-order array functions do not support code generation, so they all run before the explode.
    Everything after it is a single whole-stage codegen stage that never copies a model.
    """
    types = {field.name: field.dataType for field in models.schema}
    point_type = types["_points"].elementType
    is_struct = isinstance(point_type, StructType)
    ds_array, ds_type = (
        ("_points.ds", point_type["ds"].dataType)
        if is_struct
        else ("_points", point_type)
    )
    first_day, last_day = (
        epoch_days(name, types[name]) for name in ("first_ds", "last_ds")
    )
    model_z_cols = (
        ["interval_z"] if interval_width is None and "interval_z" in types else []
    )
    default_z = normal_quantile(
        INTERVAL_WIDTH if interval_width is None else interval_width
    )
    lower, upper = _bounds_for_z_score(coalesce(*model_z_cols, lit(default_z)))
    seasonal_cols = {
        season.name: _seasonality_columns(season, isinstance(ds_type, DateType))
        for season in SEASONALITIES
    }

    epoch_cols = {
        "_days": transform(ds_array, lambda ds: epoch_days(ds, ds_type)),
        "_first": first_day,
        "_last": last_day,
    }
    trends = expr(
        """transform(transform(_days, day -> try_divide(day - _first, _last - _first)), t -> aggregate(
        _bends, m + k * t, (level, bend) -> level + bend.deltas * greatest(t - bend.changepoints, 0D)))"""
    )
    array_cols = {
        "_trends": trends,
        **{f"_{name}_sums": sums for name, (sums, _) in seasonal_cols.items()},
    }
    day_sql = "get(_days, _place)"
    time_cols = {
        "_day": expr(day_sql),
        "_t": expr(f"try_divide({day_sql} - _first, _last - _first)"),
    }
    time_cols |= {
        f"_{name}_angle": season_angle(day_sql, period)
        for name, period, _ in SEASONALITIES
    }
    components = {
        "trend": get("_trends", "_place"),
        **{name: value for name, (_, value) in seasonal_cols.items()},
    }
    temp_cols_sql = ", ".join(
        [
            "_points",
            "_point",
            "_place",
            "_bends",
            "_drift",
            *epoch_cols,
            *array_cols,
            *time_cols,
        ]
    )

    # With an inner explode, Spark would infer a non-empty filter and compute the points a second time.
    exploded = posexplode_outer("_points").alias("_place", "_point")
    rows = models.withColumns(epoch_cols).withColumns(array_cols).select("*", exploded)
    return (
        (rows if keep_empty else rows.filter("_place IS NOT NULL"))
        .withColumns(time_cols)
        .withColumns(
            {name: col("y_scale") * value for name, value in components.items()}
        )
        .selectExpr(
            f"* EXCEPT ({temp_cols_sql})",
            "_point.*" if is_struct else "_point AS ds",
            "yearly + weekly + daily AS additive_terms",
            "trend + (yearly + weekly + daily) AS yhat",
            "y_scale * sqrt(sigma * sigma + if(_t > 1, _drift * pow(_t - 1, 3), 0)) AS yhat_sd",
        )
        .withColumns({"yhat_lower": lower, "yhat_upper": upper})
    )


def predict_at(
    models: DataFrame,
    points: Column | str,
    interval_width: float | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Predict each model row at ``points``, a per-row array of dates or of structs with a ``ds`` field.

    Returns one row per point, with the model's other columns, the point's fields, the components,
    ``yhat``, its standard deviation ``yhat_sd`` and its bounds. With ``keep_empty``, a model
    without points produces one row of null predictions.
    """
    return _evaluate_models(
        _with_model_constants(models).withColumn("_points", as_column(points)),
        interval_width,
        keep_empty,
    )


def predict(
    models: DataFrame,
    dates: DataFrame,
    keys: Sequence[str],
    interval_width: float | None = None,
    components: bool = False,
) -> DataFrame:
    """Add ``yhat`` and its bounds to every row of ``dates`` whose key has a model."""
    model_cols = [
        name for name in models.columns if name in (*COEFFICIENTS, "interval_z")
    ]
    joined = null_safe_join(
        dates, _with_model_constants(models.select(*keys, *model_cols)), keys
    )
    joined = joined.selectExpr("* EXCEPT (ds)", "array(ds) AS _points")
    component_cols = COMPONENTS if components else ()
    return _evaluate_models(joined, interval_width).select(
        *dates.columns, *component_cols, "yhat", "yhat_upper", "yhat_lower"
    )


def regressor_effect(predictions: DataFrame, name: str) -> Column:
    """Return the contribution of the packed regressor ``name``. Categories unseen in training contribute 0."""
    if isinstance(predictions.schema[name].dataType, StringType):
        effect = try_element_at("effects", concat(lit(f"{name}="), name))
    else:
        effect = try_element_at("effects", lit(name)) * col(name)
    return when(effect != 0, col("y_scale") * effect).otherwise(0.0)


def select_forecast_columns(
    forecast: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Select the serving columns: the keys, the date, the prediction and its bounds."""
    return forecast.select(*keys, *FORECAST_COLUMNS)


def scoring_dates(periods: int = HORIZON, include_history: bool = True) -> Column:
    """Return a sorted array of the ``periods`` days after ``last_ds`` and, optionally, the distinct history dates."""
    future = future_dates("last_ds", periods)
    return sort_array(array_union("history_ds", future)) if include_history else future


def score(
    models: DataFrame,
    keys: Sequence[Column | str],
    periods: int = HORIZON,
    include_history: bool = True,
    interval_width: float | None = None,
) -> DataFrame:
    """Predict ``periods`` future days and, optionally, the history dates, using only the stored models."""
    return select_forecast_columns(
        predict_at(models, scoring_dates(periods, include_history), interval_width),
        keys,
    )
