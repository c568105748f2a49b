"""Forecast sparse hourly series, treating missing hours as zero sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from tillcast.functions.dates import hour_number, hour_start
from tillcast.models.additive import AdditiveConfig, fit_packed
from tillcast.models.packing import label_all_as_history, last_history_date, pack_series
from tillcast.models.prediction import COEFFICIENTS, predict_at
from tillcast.operators.receipts import GAP_BLOCK_HOURS
from tillcast.operators.skew import repartition_by_keys

HOURLY_CONFIG = AdditiveConfig(yearly=0)

# Two days give two observations of each hour of the day.
MIN_HOURS = 48


def forecast_hourly(
    hourly_df: DataFrame,
    keys: Sequence[str],
    periods: int,
    config: AdditiveConfig = HOURLY_CONFIG,
) -> DataFrame:
    """Fit each series spanning at least two days, then predict its history and ``periods`` future hours.

    ``hourly_df`` contains the keys, the hour start ``ds`` and ``y``. Future rows have null ``y``. Missing
    hours count as 0 but are never packed, and predictions are distributed across tasks in blocks, so a
    row with an incorrect year cannot produce an oversized array.
    """
    if periods < 0:
        raise ValueError(f"A number of periods cannot be negative, got {periods}.")
    packed_df = pack_series(
        label_all_as_history(repartition_by_keys(hourly_df, keys)), keys
    )
    span_hours = (
        hour_number(last_history_date()) - hour_number(expr("get(history, 0).ds")) + 1
    )
    fitted_df = fit_packed(
        packed_df.filter(span_hours >= MIN_HOURS), config, per_day=24
    )

    first_hour = hour_number("first_ds")
    last_hour = hour_number("last_ds")
    block_start = col("_start")
    block_end = least(block_start + GAP_BLOCK_HOURS - 1, last_hour + periods)
    blocks_df = fitted_df.withColumn(
        "_start",
        explode(sequence(first_hour, last_hour + periods, lit(GAP_BLOCK_HOURS))),
    )
    observed_points = F.filter(
        "history",
        lambda point: hour_number(point["ds"]).between(block_start, block_end),
    )
    blocks_df = repartition_by_keys(
        blocks_df.select(
            *keys, *COEFFICIENTS, block_start, observed_points.alias("_busy")
        ),
        [*keys, "_start"],
    )

    def make_fill_point(hour: Column) -> Column:
        return struct(
            hour_start(hour).alias("ds"), when(hour < last_hour, 0.0).alias("y")
        )

    missing_hours = array_except(
        sequence(block_start, block_end), transform("_busy.ds", hour_number)
    )
    forecast_df = predict_at(
        blocks_df, concat("_busy", transform(missing_hours, make_fill_point))
    )
    return forecast_df.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper")
