"""Fit an autoregressive integrated moving-average (ARIMA) model to each series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, datediff, expr, inline

from tillcast.models.kernels.arima import fit_series
from tillcast.models.kernels.batches import iter_series
from tillcast.models.packing import last_history_date, make_struct_udf

MIN_HISTORY = 60

# Orders evaluated for each series, as (differencing order, AR lags, MA lags).
# Lags of 7 and 14 days capture weekly seasonality.
CANDIDATE_ORDERS = (
    (0, tuple(range(1, 15)), ()),
    (0, (1, 2, 7, 8, 9, 14), (1, 7)),
    (1, tuple(range(1, 15)), ()),
    (1, tuple(range(1, 15)), tuple(range(1, 8))),
)


def predict_arima_holdout(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict each series' holdout using the model with the lowest AIC on its history.

    The history is linearly interpolated over gaps and differenced ``d`` times to give ``z``. The
    model is ``z[t] = c + sum(ar[i] z[t-i]) + sum(ma[j] e[t-j]) + e[t]``, with 1-based lags.
    """

    def fit_batch(histories: pa.Array, horizons: pa.Array) -> list[dict]:
        return [
            fit_series(
                np.interp(
                    np.arange(series["ds"][0], series["ds"][-1] + 1),
                    series["ds"],
                    series["y"],
                ),
                horizon or 0,
                CANDIDATE_ORDERS,
            )
            for series, horizon in zip(iter_series(histories), horizons.to_pylist())
        ]

    fit_udf = make_struct_udf(
        fit_batch,
        "d int, c double, ar array<double>, ma array<double>, path array<double>",
    )
    return (
        packed_df.filter(col("n_history") >= MIN_HISTORY)
        .withColumn("last_ds", last_history_date())
        .withColumn(
            "_fit", fit_udf("history", datediff(array_max("holdout.ds"), "last_ds"))
        )
        .select(*keys, "last_ds", "_fit.*", inline("holdout"))
        .select(
            *keys,
            "ds",
            "y",
            "d",
            "c",
            "ar",
            "ma",
            expr("element_at(path, datediff(ds, last_ds))").alias("yhat"),
        )
    )
