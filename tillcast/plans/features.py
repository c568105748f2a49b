"""Build model features for every store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import features
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON
from tillcast.operators.timeline import future_frame
from tillcast.plans.common import (
    STORE_KEYS,
    read_store_history,
    read_store_totals,
    with_store_events,
)


def rolling_sales_features(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Compute each store's rolling sales statistics over the previous 7 and 28 days, excluding the current day."""
    # Repartition by store first; otherwise the window's shuffle would include a derived day number for every row.
    totals = repartition_by_keys(read_store_totals(spark, source, table), STORE_KEYS)
    features_df = features.with_rolling_statistics(totals, STORE_KEYS, (7, 28))
    return features_df.select(
        "store", "ds", "y", "mean_7", "mean_28", "n_28", "min_28", "max_28", "std_28"
    )


def lag_calendar_features(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Add 1-, 7-, 14- and 364-day lags and calendar features to each store's daily totals."""
    return features.with_calendar(
        features.with_lags(
            read_store_totals(spark, source, table).drop("n_lines"), STORE_KEYS
        )
    )


def seasonal_design_terms(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Add scaled time and yearly, weekly and daily Fourier terms to each history row as regression features."""
    return features.with_design_terms(
        read_store_history(spark, source, table, horizon), STORE_KEYS
    )


def holiday_promotion_features(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Join holidays and active promotions to each store's historical dates and next ``horizon`` days."""
    store_dates = future_frame(
        read_store_totals(spark, source, table), STORE_KEYS, horizon
    ).select("store", "ds")
    return with_store_events(spark, source, store_dates)
