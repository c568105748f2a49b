"""Time series diagnostics for model selection. Inputs must be series DataFrames without null values."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    least,
    lit,
    month,
    regr_slope,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.functions.dates import iso_weekday
from tillcast.operators.series import (
    time_ordered_window,
    aggregate_over_days,
    series_window,
    ordered_unbounded_window,
)
from tillcast.operators.timeline import days_to_next_row, repeat_daily

# Dickey-Fuller test with a constant: the asymptotic 5% critical value, and the minimum pair count
# and residual variance required for a valid test statistic.
UNIT_ROOT_CRITICAL_VALUE = -2.86
UNIT_ROOT_MIN_PAIRS = 20
UNIT_ROOT_MIN_VARIANCE = 1e-9


def seasonal_indices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean for each weekday and month, and its ratio to the overall series mean."""
    slots = stack(lit(2), lit("weekday"), iso_weekday("ds"), lit("month"), month("ds"))
    season_window = series_window([*keys, "season"])
    overall_mean = F.sum("_total").over(season_window) / F.sum("n").over(season_window)
    return (
        df.select(*keys, "y", slots.alias("season", "slot"))
        .groupBy(*keys, "season", "slot")
        .agg(
            count("*").alias("n"), avg("y").alias("mean_y"), F.sum("y").alias("_total")
        )
        .withColumn("seasonal_index", try_divide("mean_y", overall_mean))
        .drop("_total")
    )


def autocorrelation(df: DataFrame, keys: Sequence[str], max_lag: int = 28) -> DataFrame:
    """Compute each series' length ``n`` and autocorrelation ``acf`` at lags of 1 to ``max_lag`` calendar days.

    Gaps are padded with null rows so that row offsets equal day offsets and all lags are computed
    in one pass. Padding is capped at ``max_lag`` rows per gap, since no pair spans more days than that.
    Requires two sorts: one to centre the values and detect gaps, and one to order the padded rows.
    """
    full_window = ordered_unbounded_window(keys)
    lags = range(1, max_lag + 1)
    has_variance = F.min("y").over(full_window) < F.max("y").over(full_window)
    centred = df.select(
        *keys,
        "ds",
        when(has_variance, col("y") - avg("y").over(full_window))
        .otherwise(0.0)
        .alias("c"),
    )
    padded = repeat_daily(centred, least(days_to_next_row(keys), lit(max_lag + 1)))
    padded = padded.withColumn("c", expr("if(days_on = 0, c, NULL)"))
    window = time_ordered_window(keys)
    lagged = padded.select(
        *keys, "c", *[F.lag("c", lag).over(window).alias(f"c_{lag}") for lag in lags]
    )
    lag_template = "struct({0} AS lag_days, count(c * c_{0}) AS n_pairs, try_divide(sum(c * c_{0}), sum(c * c)) AS acf)"
    all_lags = expr(f"array({', '.join(map(lag_template.format, lags))})")
    lag_stats = lagged.groupBy(*keys).agg(
        count("c").alias("n"), all_lags.alias("_lags")
    )
    return lag_stats.select(*keys, "n", inline("_lags"))


def white_noise_test(
    df: DataFrame, keys: Sequence[str], max_lag: int = 14
) -> DataFrame:
    """Run the Ljung-Box test per series, returning ``q_stat`` and an ``autocorrelated`` flag at the 5% level.

    Each lag is weighted using its observed pair count, so gaps do not deflate the statistic. ``n_lags``
    counts the lags that have pairs, and ``worst_lag`` is the lag with the largest absolute autocorrelation.
    Results are null for a constant series.
    """
    acf_df = autocorrelation(df, keys, max_lag)
    test_stats = acf_df.groupBy(*keys).agg(
        F.max("n").alias("n"),
        count("acf").alias("n_lags"),
        expr("sum(n * (n + 2) * acf * acf / n_pairs)").alias("q_stat"),
        expr(
            "max_by(lag_days, (abs(acf), -lag_days)) FILTER (WHERE acf IS NOT NULL)"
        ).alias("worst_lag"),
    )
    # Wilson-Hilferty approximation of the 95th percentile of the chi-squared distribution.
    critical_value = f"n_lags * pow(1 - 2 / (9 * n_lags) + {NormalDist().inv_cdf(0.95)}D * sqrt(2 / (9 * n_lags)), 3)"
    return test_stats.withColumn(
        "autocorrelated", expr(f"if(n_lags > 0, q_stat > {critical_value}, NULL)")
    )


def unit_root_test(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Dickey-Fuller test on each series (``diff_order`` 0) and its first differences (1).

    Regresses the change between consecutive calendar days on the previous day's value. Results are
    null if the regression has too few observations, is underdetermined or fits perfectly.
    """
    result_keys = [*keys, "diff_order"]
    window = series_window(keys)
    lagged = df.withColumns(
        {
            f"y{days}": aggregate_over_days("max(y)", keys, -days, -days)
            for days in (1, 2)
        }
    )
    y, y1, y2 = map(col, ("y", "y1", "y2"))

    # Sum the residuals in a second pass; a difference of sums is too imprecise to detect a perfect fit.
    def build_regression_terms(
        order: int, level: Column, change: Column
    ) -> list[Column]:
        slope = regr_slope(change, level).over(window)
        residual = (
            change
            - avg(change).over(window)
            - slope * (level - avg(level).over(window))
        )
        terms = {"level": level, "change": change, "slope": slope, "residual": residual}
        return [term.alias(f"{name}_{order}") for name, term in terms.items()]

    fit_template = """struct(
        {0} AS diff_order, count(change_{0}) AS n,
        if(min(level_{0}) < max(level_{0}), first(slope_{0}), NULL) AS slope,
        try_divide(sum(residual_{0} * residual_{0}), count(change_{0}) - 2) AS variance,
        regr_sxx(change_{0}, level_{0}) AS spread)"""
    # Compute both regressions as columns of the same row to preserve the existing sort order.
    terms_df = lagged.select(
        *keys,
        *build_regression_terms(0, y1, y - y1),
        *build_regression_terms(1, y1 - y2, (y - y1) - (y1 - y2)),
    )
    fit_structs = array(*[expr(fit_template.format(order)) for order in (0, 1)])
    fits = (
        terms_df.groupBy(*keys)
        .agg(fit_structs.alias("_fits"))
        .select(*keys, inline("_fits"))
    )
    is_valid_fit = (col("n") >= UNIT_ROOT_MIN_PAIRS) & (
        col("variance") >= UNIT_ROOT_MIN_VARIANCE
    )
    t_stat = expr("try_divide(slope, sqrt(try_divide(variance, spread)))")
    return fits.withColumn("slope", when(is_valid_fit, col("slope"))).select(
        *result_keys,
        "n",
        "slope",
        t_stat.alias("t_stat"),
        (t_stat < UNIT_ROOT_CRITICAL_VALUE).alias("stationary"),
    )


def decompose_weekly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose ``y`` into ``trend`` (centred 7-day moving average), ``seasonal`` (weekday effect) and ``remainder``."""
    smoothed = df.withColumn("trend", aggregate_over_days("avg(y)", keys, -3, 3))
    effects = {
        f"_effect_{weekday}": expr(
            f"avg(if(weekday(ds) = {weekday}, y - trend, NULL))"
        ).over(series_window(keys))
        for weekday in range(7)
    }
    # Weight each observed weekday equally when centring, regardless of its row count.
    mean_effect = try_divide(
        sum(map(zeroifnull, effects)),
        sum(isnotnull(name).cast("int") for name in effects),
    )
    seasonal = get(array(*effects), F.weekday("ds")) - mean_effect
    decomposed = smoothed.withColumns(effects).withColumn("seasonal", seasonal)
    return decomposed.select(
        *keys,
        "ds",
        "y",
        "trend",
        "seasonal",
        expr("y - trend - seasonal").alias("remainder"),
    )
