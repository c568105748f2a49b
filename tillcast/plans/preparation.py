"""Data preparation jobs for store time series: train/holdout split, cleaning, gap detection and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillcast.operators import cleaning, imputation, timeline
from tillcast.operators.series import head_per_series, order_by_time
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON, train_split, with_holdout_flag
from tillcast.plans.common import STORE_KEYS, read_store_history, read_store_totals
from tillcast.sources.inputs import LEDGER
from tillcast.sources.scratch import cached
from tillcast.sources.tables import OutputDirectory

RANK_ERROR = 0.05


def prepare_training_history(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Aggregate sales lines into cleaned daily totals per store, and write ``history`` and ``holdout``.

    The latest ``horizon`` days are held out without cleaning. Earlier days are dropped if their total is
    missing, non-positive or above the store's outlier fence. The resulting gaps are not filled.
    """
    output_dir = OutputDirectory(spark, output)
    labelled_days = cleaning.label_days(
        read_store_totals(spark, source, table), STORE_KEYS, horizon
    )
    with cached(
        labelled_days.select("store", "ds", "y", "is_history", "is_holdout")
    ) as daily_totals:
        output_dir.publish(
            "holdout", daily_totals.filter("is_holdout").select("store", "ds", "y")
        )
        return output_dir.publish(
            "history", daily_totals.filter("is_history").select("store", "ds", "y")
        )


def train_holdout_split(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Split each store's uncleaned daily totals chronologically, and write ``train`` and ``holdout``."""
    output_dir = OutputDirectory(spark, output)
    flagged_days = with_holdout_flag(
        read_store_totals(spark, source, table), STORE_KEYS, horizon
    )
    subset = expr("if(is_holdout, 'holdout', 'train')").alias("subset")
    with cached(
        flagged_days.select("store", "ds", "y", "recency", subset)
    ) as daily_totals:
        train, holdout = (
            output_dir.publish(name, daily_totals.filter(col("subset") == name))
            for name in ("train", "holdout")
        )
    return train.unionByName(holdout)


def _read_training_days(
    spark: SparkSession, source: str, table: str | None, horizon: int
) -> DataFrame:
    return train_split(
        repartition_by_keys(read_store_totals(spark, source, table), STORE_KEYS),
        STORE_KEYS,
        horizon,
    )


def outlier_fences(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute each store's exact training quartiles, outlier fences and number of retained days."""
    return cleaning.summarize_fences(
        cleaning.drop_missing(_read_training_days(spark, source, table, horizon)),
        STORE_KEYS,
    )


def outlier_fences_approx(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
    relative_error: float = RANK_ERROR,
) -> DataFrame:
    """Compute each store's upper fence from approximate quartiles with rank error up to ``relative_error``."""
    observed_days = cleaning.drop_missing(
        _read_training_days(spark, source, table, horizon)
    )
    summary = cleaning.summarize_fences(
        observed_days, STORE_KEYS, cleaning.OutlierRule(relative_error=relative_error)
    )
    return summary.drop("iqr", "lower_fence")


def line_fences_approx(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    relative_error: float = RANK_ERROR,
) -> DataFrame:
    """Count raw sales lines above the outlier fence per store and department, to detect data entry errors."""
    sales_lines = (
        LEDGER.only("store", "dept", "sales")
        .read(spark, source, table)
        .filter("store IS NOT NULL")
    )
    return cleaning.count_fact_outliers(
        sales_lines, ["store", "dept"], "sales", relative_error
    )


def rejected_training_days(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return the training days dropped during cleaning, with the rejection reason, for auditing."""
    return cleaning.get_rejected_days(
        cleaning.label_days(
            read_store_totals(spark, source, table), STORE_KEYS, horizon
        ),
        STORE_KEYS,
    )


def winsorize_training_days(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Clip extreme training totals to each store's outlier fences instead of dropping them."""
    return cleaning.winsorize(
        _read_training_days(spark, source, table, horizon), STORE_KEYS
    )


def newest_days_preview(
    spark: SparkSession, source: str, *, table: str | None = None, rows: int = 5
) -> DataFrame:
    """Return the latest cleaned training rows for each store, sorted by date descending."""
    latest_rows = head_per_series(
        read_store_history(spark, source, table), STORE_KEYS, rows
    )
    return order_by_time(latest_rows, STORE_KEYS, descending=True).select(
        "store", "pos", "ds", "y"
    )


def future_dates(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return each store's prediction dates: its history dates plus the next ``horizon`` days."""
    return timeline.future_frame(
        read_store_history(spark, source, table, horizon), STORE_KEYS, horizon
    )


def calendar_gaps(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Find ranges of consecutive days on which a store has no valid total."""
    return timeline.find_gaps(read_store_totals(spark, source, table), STORE_KEYS)


def fill_forward_daily_grid(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Resample each store's series to daily frequency and forward-fill missing totals."""
    return imputation.fill_forward(read_store_totals(spark, source, table), STORE_KEYS)


def interpolate_missing_days(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Fill gaps in each store's series by linear interpolation."""
    return imputation.interpolate(read_store_totals(spark, source, table), STORE_KEYS)


def impute_weekday_median(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Impute missing training days with the store's day-of-week median, excluding the holdout to avoid leakage."""
    imputed = imputation.fill_with_weekday_median(
        _read_training_days(spark, source, table, horizon), STORE_KEYS
    )
    return imputed.replace("series", "store", subset="method")
