"""Exploratory analysis jobs that show which store series can be modelled and guide model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import diagnostics, events
from tillcast.operators.series import profile
from tillcast.plans.common import (
    STORE_KEYS,
    read_store_holidays,
    read_store_history,
    read_store_totals,
)
from tillcast.sources.inputs import PROMOTIONS


def series_profile(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Profile each store's daily series: length, date range, gaps and summary statistics."""
    return profile(read_store_totals(spark, source, table), STORE_KEYS)


def seasonal_indices(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Compute each store's seasonal indices by weekday and month, to show which seasonalities a model needs."""
    return diagnostics.seasonal_indices(
        read_store_history(spark, source, table), STORE_KEYS
    )


def autocorrelation_by_lag(
    spark: SparkSession, source: str, *, table: str | None = None, max_lag: int = 28
) -> DataFrame:
    """Compute each store's autocorrelation at lags of 1 to ``max_lag`` days, to guide lag and order selection."""
    return diagnostics.autocorrelation(
        read_store_history(spark, source, table), STORE_KEYS, max_lag
    ).drop("n")


def stationarity_test(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Test each store's history and its first differences for a unit root, to choose the differencing order."""
    return diagnostics.unit_root_test(
        read_store_history(spark, source, table), STORE_KEYS
    )


def weekly_decomposition(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Decompose each store's history into a moving-average trend, a weekday effect and a remainder."""
    return diagnostics.decompose_weekly(
        read_store_history(spark, source, table), STORE_KEYS
    )


def promotion_uplift(
    spark: SparkSession, source: str, *, table: str | None = None, base_days: int = 28
) -> DataFrame:
    """Measure each promotion's sales uplift against a baseline of the preceding non-promotion days."""
    return events.promotion_uplift(
        read_store_totals(spark, source, table),
        PROMOTIONS.read(spark, source),
        base_days,
    )


def holiday_effects(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Measure each holiday's effect per market, against the same weekday a week before and after."""
    return events.holiday_effects(
        read_store_totals(spark, source, table), read_store_holidays(spark, source)
    )
