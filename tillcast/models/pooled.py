"""Pooled linear regression across all series, using lag, rolling and calendar features.

Values are normalized by their series' recent level, so series of any scale can train the same
model and a series too short for its own model still gets a forecast. The model is linear in
the log ratios, which limits the influence of any single volatile series.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    expr,
    lag,
    last,
    least,
    lit,
    ln,
    row_number,
    struct,
    weekday,
    when,
)

from tillcast.functions.numeric import safe_ratio
from tillcast.functions.seasonality import YEARLY, fourier_terms
from tillcast.operators.series import time_ordered_window, series_window

# Window size of the rolling mean that defines the level.
LEVEL_ROWS = 28

# Window sizes of the rolling mean features: over all preceding days, and over the same weekday only.
RECENT_ROWS = (7, 91)
SAME_WEEKDAY_ROWS = (1, 4, 13)

YEARLY_PAIRS = 2


def _log_ratio_to_level(value: Column | str) -> Column:
    return coalesce(ln(safe_ratio(value, "level")), lit(0.0))


def _feature_columns() -> dict[str, Column]:
    mean_cols = [f"mean_{size}" for size in RECENT_ROWS] + [
        f"weekday_mean_{size}" for size in SAME_WEEKDAY_ROWS
    ]
    yearly_terms = fourier_terms("unix_date(ds)", YEARLY.period, YEARLY_PAIRS)
    return {
        "intercept": lit(1.0),
        **{name: _log_ratio_to_level(name) for name in mean_cols},
        **{
            f"iso_weekday_{day + 1}": (weekday("ds") == day).cast("double")
            for day in range(1, 7)
        },
        **{f"yearly_{i + 1}": yearly_terms[i] for i in range(2 * YEARLY_PAIRS)},
    }


def with_lag_features(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rolling means of the preceding history values to every history and holdout row.

    Means are computed at each history row and forward-filled to later rows, so all holdout rows
    of a series use the end of its history and no holdout value leaks into the features.
    """

    def with_rolling_means(
        df: DataFrame, window: WindowSpec, window_sizes: dict[str, int]
    ) -> DataFrame:
        # Use differences of cumulative sums so that the cost does not grow with the window size.
        cumulative, preceding = (
            window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
        means = [
            (
                (col("_sum") - lag("_sum", size, 0.0).over(window))
                / least("_count", lit(size))
            ).alias(name)
            for name, size in window_sizes.items()
        ]
        return (
            df.withColumns(
                {
                    "_sum": F.sum("y").over(cumulative),
                    "_count": row_number().over(window),
                }
            )
            .withColumn("_means", when(col("is_history"), struct(*means)))
            .withColumn("_means", last("_means", ignorenulls=True).over(preceding))
            .select(*df.columns, "_means.*")
        )

    last_ds = F.max(expr("if(is_history, ds, NULL)")).over(series_window(keys))
    rows = days.filter("is_history OR is_holdout").select(
        *keys,
        "ds",
        "y",
        "is_history",
        datediff("ds", last_ds).alias("lead_days"),
        weekday("ds").alias("_weekday"),
    )
    rows = with_rolling_means(
        rows,
        time_ordered_window(keys),
        {"level": LEVEL_ROWS, **{f"mean_{n}": n for n in RECENT_ROWS}},
    )
    rows = with_rolling_means(
        rows,
        time_ordered_window([*keys, "_weekday"]),
        {f"weekday_mean_{n}": n for n in SAME_WEEKDAY_ROWS},
    )
    return rows.filter("level IS NOT NULL").drop("_weekday")


def fit_pooled(features_df: DataFrame, l2_penalty: float = 10.0) -> DataFrame:
    """Fit the pooled model to the history rows of :func:`with_lag_features`; return a ``weight`` per ``feature``.

    Each task computes the Gram matrix of its examples and Spark sums these into the normal equations,
    whose size depends only on the number of features. With few examples, ``l2_penalty`` shrinks the
    weights towards 0, where the model simply predicts the level.
    """
    features = _feature_columns()
    n_cols = len(features) + 1

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((n_cols, n_cols))
        for batch in batches:
            values = np.vstack([column.to_numpy() for column in batch.columns])
            partial_gram += values @ values.T
        yield pa.record_batch(
            {"cell": np.arange(n_cols * n_cols), "product": partial_gram.ravel()}
        )

    examples = features_df.filter("is_history").select(
        *[value.alias(name) for name, value in features.items()],
        _log_ratio_to_level("y").alias("label"),
    )
    sums = (
        examples.mapInArrow(compute_gram_matrix, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    gram = np.zeros((n_cols, n_cols))
    gram.flat[sums["cell"].to_numpy()] = sums["sum(product)"].to_numpy()
    weights = np.linalg.solve(
        gram[:-1, :-1] + l2_penalty * np.eye(len(features)), gram[:-1, -1]
    )
    return features_df.sparkSession.createDataFrame(
        pa.table({"feature": list(features), "weight": weights})
    ).coalesce(1)


def predict_pooled_holdout(
    features_df: DataFrame, model: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Predict the holdout rows of :func:`with_lag_features` using the weights from :func:`fit_pooled`."""
    features = _feature_columns()
    weights = dict(model.select("feature", "weight").take(len(features)))
    yhat = col("level") * exp(
        sum(weights[name] * value for name, value in features.items())
    )
    return features_df.filter("NOT is_history").select(
        *keys, "ds", "y", "lead_days", yhat.alias("yhat")
    )
