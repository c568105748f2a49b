"""Additive Holt-Winters exponential smoothing with level, trend and weekly seasonality."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from tillcast.models.kernels.batches import flatten_series
from tillcast.models.kernels.smoothing import fit_smoothing_batch
from tillcast.models.packing import last_history_date, make_struct_udf

# Two full weekly cycles give two observations per weekday.
MIN_HISTORY = 14

# Candidate smoothing parameters for the level, trend and seasonal components.
ALPHAS = (0.02, 0.05, 0.1, 0.2, 0.4)
BETAS = (0.0, 0.001)
GAMMAS = (0.01, 0.03, 0.1)


def fit_smoothing(packed: DataFrame) -> DataFrame:
    """Fit each packed series, adding the parameters with the lowest one-step-ahead ``sse`` and the final state."""
    grid = np.array(list(itertools.product(ALPHAS, BETAS, GAMMAS)))

    def fit_batch(histories: pa.Array) -> list[dict]:
        offsets, columns = flatten_series(histories)
        return fit_smoothing_batch(offsets, columns["ds"], columns["y"], grid)

    schema = "alpha double, beta double, gamma double, sse double, level double, slope double, weekdays array<double>"
    eligible = packed.filter(col("n_history") >= MIN_HISTORY)
    return eligible.withColumn(
        "_fit", make_struct_udf(fit_batch, schema)("history")
    ).select(*packed.columns, "_fit.*")


def predict_smoothing_holdout(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict every series' holdout, including its selected smoothing parameters in the output."""
    fitted = fit_smoothing(packed).withColumn("last_ds", last_history_date())
    yhat = expr("level + datediff(ds, last_ds) * slope + weekdays[weekday(ds)]")
    holdout_days = fitted.select("*", inline("holdout"))
    return holdout_days.select(
        *keys, "ds", "y", "alpha", "beta", "gamma", "sse", yhat.alias("yhat")
    )
