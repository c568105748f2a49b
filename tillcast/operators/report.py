"""Prepare data for charts of actuals against forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, expr

from tillcast.operators.series import series_extent, series_window
from tillcast.operators.skew import null_safe_join
from tillcast.sources.scratch import materialize

# Chart lookback period, measured from the last history date.
REPORT_DAYS = 60


def attach_actuals(
    forecast: DataFrame, actuals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the actual value ``y`` to each forecast row; it is null for unmatched rows."""
    return null_safe_join(
        forecast, actuals.select(*keys, "ds", "y").hint("merge"), [*keys, "ds"], "left"
    )


def filter_recent(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    lookback_days: int = REPORT_DAYS,
) -> DataFrame:
    """Keep rows from ``lookback_days`` before their series' last history date onward, including future dates."""
    start_dates = series_extent(history, keys).select(
        *keys, date_sub("last_ds", lookback_days).alias("_start")
    )
    return null_safe_join(df, start_dates, keys, "left_semi", expr("ds >= _start"))


def build_chart_data(
    forecast: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    lookback_days: int = REPORT_DAYS,
) -> DataFrame:
    """Return recent and future forecast rows joined to their historical actuals.

    The history is read twice, so it is filtered to the lookback period and materialized first.
    """
    history_with_age = history.withColumn(
        "_age", datediff(F.max("ds").over(series_window(keys)), "ds")
    )
    recent_history = materialize(
        history_with_age.filter(col("_age") <= lookback_days).select(*keys, "ds", "y")
    )
    return attach_actuals(
        filter_recent(forecast, recent_history, keys, lookback_days),
        recent_history,
        keys,
    )
