"""Build daily holiday and promotion features per store, and measure their effects on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    last,
    least,
    lit,
    sequence,
    struct,
)

from tillcast.functions.numeric import finite_or_null, safe_ratio
from tillcast.operators.series import series_extent
from tillcast.operators.skew import salted_join, repartition_by_keys
from tillcast.sources.scratch import materialize

_STORE_DAY = ["store", "ds"]
_PERIOD = ["store", "start_date", "end_date"]


def store_holidays(stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the distinct dated holidays of each store's market as ``store``, ``market``, ``ds``, ``holiday``."""
    holiday = struct(col("holiday_date").alias("ds"), "holiday")
    valid_holidays = calendar.dropna(subset=["market", "holiday_date"])
    by_market = valid_holidays.groupBy("market").agg(
        collect_set(holiday).alias("holidays")
    )
    joined = salted_join(
        stores.select("store", "market").dropna(),
        by_market,
        ["market"],
        salt_by="store",
    )
    return repartition_by_keys(joined, ["store"]).select(
        "store", "market", inline("holidays")
    )


def get_valid_promotions(promotions: DataFrame) -> DataFrame:
    """Return the distinct promotions with a non-null store and ``start_date <= end_date``."""
    return promotions.filter("store IS NOT NULL AND start_date <= end_date").distinct()


def _explode_periods(
    periods: DataFrame, days: DataFrame, days_before: int = 0
) -> DataFrame:
    """Explode distinct periods into daily rows, clipped to the date range of ``days`` to bound open-ended periods.

    Periods are repartitioned before the explode because they may be skewed towards one store.
    """
    date_ranges = series_extent(days, ["store"])
    start = greatest(date_sub("start_date", days_before), "first_ds")
    end = least("end_date", "last_ds")
    overlapping = repartition_by_keys(
        salted_join(periods, date_ranges, ["store"], salt_by="end_date").filter(
            start <= end
        ),
        _PERIOD,
    )
    return overlapping.select(
        *periods.columns, explode(sequence(start, end)).alias("ds")
    )


def with_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, ``holiday`` and ``days_to_holiday`` to a DataFrame with one row per store and date.

    ``holidays`` is the output of :func:`store_holidays`. If several share a date, the first by name is used.
    Holidays are unioned with the daily rows so that a window can find the next one without a range join.
    """
    markers = holidays.groupBy(*_STORE_DAY).agg(F.min("holiday").alias("holiday"))
    markers = markers.select(*_STORE_DAY, struct("ds", "holiday").alias("_mark"))
    desc_window = Window.partitionBy("store").orderBy(desc("ds"), isnull("_mark"))
    next_holiday = last("_mark", ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_by_keys(
            days.unionByName(markers, allowMissingColumns=True), ["store"]
        )
        .withColumn("_coming", next_holiday)
        .filter("_mark IS NULL")
        .select(
            *days.columns,
            expr("_coming.ds <=> ds").alias("is_holiday"),
            expr("if(_coming.ds = ds, _coming.holiday, NULL)").alias("holiday"),
            datediff("_coming.ds", "ds").alias("days_to_holiday"),
        )
    )


def with_promotions(days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the active promotion count ``n_promotions`` and maximum ``discount`` (or 0) per store and date.

    ``days`` is read twice, so it is materialized first.
    """
    days = materialize(days)
    periods = (
        get_valid_promotions(promotions)
        .groupBy(*_PERIOD)
        .agg(
            count("*").alias("n_promotions"),
            F.max(finite_or_null("discount")).alias("discount"),
        )
    )
    daily_promotions = (
        _explode_periods(periods, days)
        .groupBy(*_STORE_DAY)
        .agg(
            F.sum("n_promotions").alias("n_promotions"),
            F.max("discount").alias("discount"),
        )
    )
    return days.join(daily_promotions, _STORE_DAY, "left").fillna(
        {"n_promotions": 0, "discount": 0.0}
    )


def promotion_uplift(
    totals: DataFrame, promotions: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compare mean sales during each promotion with non-promotion days in the preceding ``baseline_days``.

    Promotions with the same store and dates are measured once. ``totals`` is read several times, so
    it is materialized first.
    """
    totals = materialize(totals.select(*_STORE_DAY, "y"))
    promotions = get_valid_promotions(promotions.select("promo_id", *_PERIOD))
    period_days = _explode_periods(
        promotions.select(*_PERIOD).distinct(), totals, baseline_days
    )
    promo_days = (
        period_days.filter("ds >= start_date")
        .select(*_STORE_DAY, lit(True).alias("promoted"))
        .distinct()
    )
    promo_sales = expr("if(ds >= start_date, y, NULL)")
    baseline_sales = expr("if(promoted, NULL, y)")
    period_stats = (
        period_days.hint("merge")
        .join(totals.join(promo_days, _STORE_DAY, "left"), _STORE_DAY)
        .groupBy(*_PERIOD)
        .agg(
            count(promo_sales).alias("n_promo"),
            avg(promo_sales).alias("mean_promo"),
            count(baseline_sales).alias("n_base"),
            avg(baseline_sales).alias("mean_base"),
        )
    )
    return (
        salted_join(promotions, period_stats, _PERIOD, salt_by="promo_id", how="left")
        .fillna({"n_promo": 0, "n_base": 0})
        .withColumn("uplift", safe_ratio("mean_promo", "mean_base") - 1)
        .select(
            "promo_id",
            "store",
            "n_promo",
            "mean_promo",
            "n_base",
            "mean_base",
            "uplift",
        )
    )


def holiday_effects(totals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare sales on each named holiday with the same weekday a week before and after, per market.

    A store is included for a holiday only if it has a non-null total on all three days.
    """
    named_holidays = holidays.filter("holiday IS NOT NULL").withColumnRenamed(
        "ds", "holiday_date"
    )
    days = named_holidays.withColumn(
        "ds", expr("explode(array(holiday_date - 7, holiday_date, holiday_date + 7))")
    )
    complete_cases = (
        days.join(totals.filter("y IS NOT NULL").hint("merge"), _STORE_DAY)
        .groupBy(*named_holidays.columns)
        .agg(
            count("*").alias("n_days"),
            expr("max(y) FILTER (WHERE ds = holiday_date)").alias("actual"),
            expr("avg(y) FILTER (WHERE ds <> holiday_date)").alias("baseline"),
        )
        .filter("n_days = 3")
    )
    return (
        complete_cases.groupBy("market", "holiday")
        .agg(
            count("*").alias("n"),
            F.sum("actual").alias("actual"),
            F.sum("baseline").alias("baseline"),
        )
        .withColumn("effect", safe_ratio("actual", "baseline") - 1)
    )
