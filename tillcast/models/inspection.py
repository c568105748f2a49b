"""Inspect stored additive models: extract trend changepoints and evaluate accuracy on new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, posexplode, struct

from tillcast.functions import metrics
from tillcast.models.prediction import predict_at
from tillcast.operators.skew import null_safe_join, salted_join, repartition_by_keys


def extract_trend_changes(models_df: DataFrame, min_delta: float = 0.01) -> DataFrame:
    """Return one row per slope change of at least ``min_delta`` in scaled units, with its 1-based index ``pos``.

    ``change_ds`` is the changepoint date. ``slope_before`` and ``slope_after`` are in units of ``y`` per day.
    """
    span_expr = "datediff(last_ds, first_ds)"
    changes_df = models_df.select("*", posexplode("deltas").alias("_place", "_delta"))
    return (
        changes_df.filter(F.abs("_delta") >= min_delta)
        .withColumn("_at", expr("changepoints[_place]"))
        .withColumn(
            "_slope",
            expr(
                "aggregate(slice(deltas, 1, _place), k, (slope, delta) -> slope + delta)"
            ),
        )
        .selectExpr(
            "* EXCEPT (_place, _delta, _at, _slope)",
            "_place + 1 AS pos",
            f"if(_at BETWEEN 0 AND 1, date_add(first_ds, int(floor(_at * {span_expr} + 0.5D))), NULL) AS change_ds",
            f"y_scale * _slope / {span_expr} AS slope_before",
            f"y_scale * (_slope + _delta) / {span_expr} AS slope_after",
        )
    )


def score_since_training(
    models_df: DataFrame,
    actuals_df: DataFrame,
    keys: Sequence[str],
    model_id_cols: Sequence[str],
) -> DataFrame:
    """Evaluate each model on actuals after its ``last_ds``. Return one row per model, even with no new actuals.

    ``model_id_cols`` uniquely identify a model. Actuals are collected into one array per series, so
    the join produces one row per model regardless of how many models a series has.
    """
    cutoffs_df = models_df.groupBy(*keys).agg(F.min("last_ds").alias("_since"))
    new_actuals_df = null_safe_join(
        actuals_df.filter("y IS NOT NULL"), cutoffs_df, keys
    ).filter("ds > _since")
    packed_df = new_actuals_df.groupBy(*keys).agg(
        collect_list(struct("ds", "y")).alias("_values")
    )
    out_of_sample_points = expr("filter(_values, value -> value.ds > last_ds)")
    joined_df = salted_join(models_df, packed_df, keys, model_id_cols[0], "left")
    predictions_df = predict_at(
        repartition_by_keys(joined_df, model_id_cols),
        out_of_sample_points,
        keep_empty=True,
    )
    return predictions_df.groupBy(*model_id_cols).agg(
        count("y").alias("n"),
        F.max("ds").alias("newest_ds"),
        metrics.bias(),
        metrics.mae(),
        metrics.rmse(),
        metrics.coverage(),
    )
