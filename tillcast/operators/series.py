"""Build daily series from a fact table, and filter, sort and profile them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    stddev_samp,
    unix_date,
)
from pyspark.sql.types import DecimalType

from tillcast.functions.numeric import finite_or_null
from tillcast.operators.skew import repartition_by_keys
from tillcast.sources.catalog import require_columns
from tillcast.sources.sizing import configure_task_sizing


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unordered window partitioned by the series keys."""
    return Window.partitionBy(*keys)


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("ds")


def ordered_unbounded_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window over each series that shares its sort with :func:`time_ordered_window`."""
    return time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def calendar_range_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a range window between the calendar-day offsets ``start`` and ``end``; negative offsets precede the row."""
    return Window.partitionBy(*keys).orderBy(unix_date("ds")).rangeBetween(start, end)


def aggregate_over_days(
    agg_sql: str, keys: Sequence[str], start: int, end: int
) -> Column:
    """Apply ``agg_sql`` over a :func:`calendar_range_window` frame, sharing its sort with :func:`time_ordered_window`.

    Only SQL supports a range frame directly on a date column; ordering by a derived number adds another sort.
    """
    partition_clause = (
        "PARTITION BY " + ", ".join(f"`{key}`" for key in keys) if keys else ""
    )
    return expr(
        f"{agg_sql} OVER ({partition_clause} ORDER BY ds RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING)"
    )


def select_series(df: DataFrame, **key_values: object) -> DataFrame:
    """Filter to the series with the given key values, e.g. ``select_series(df, store=1)``."""
    for key, value in key_values.items():
        df = df.filter(isnull(key) if value is None else col(key) == value)
    return df


def to_series(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Validate the input columns and convert to the series schema: ``keys``, a date ``ds`` and a double ``y``."""
    require_columns(
        df, {**dict.fromkeys(keys, "key"), time_col: "date", value_col: "double"}
    )
    return df.select(
        *keys,
        col(time_col).cast("date").alias("ds"),
        col(value_col).cast("double").alias("y"),
    )


def daily_totals(
    facts: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Aggregate a fact table into daily series, with the source row count in ``n_lines``.

    Timestamps are truncated to dates, and rows with a null date are dropped. ``y`` is null if a day has
    no values or a non-finite sum. Decimals are summed exactly before being cast to double.
    Also tunes the session's task sizing for the table; see :func:`tillcast.sources.sizing.configure_task_sizing`.
    """
    require_columns(
        facts, {**dict.fromkeys(keys, "key"), time_col: "date", value_col: "double"}
    )
    configure_task_sizing(facts)
    lines = facts.select(
        *keys, col(time_col).cast("date").alias("ds"), col(value_col).alias("y")
    )
    amount = (
        col("y")
        if isinstance(lines.schema["y"].dataType, DecimalType)
        else col("y").cast("double")
    )
    return (
        lines.filter("ds IS NOT NULL")
        .groupBy(*keys, "ds")
        .agg(
            count("*").alias("n_lines"),
            finite_or_null(F.sum(amount).cast("double")).alias("y"),
        )
    )


def point_in_time_totals(
    facts: DataFrame, keys: Sequence[str], issue_dates: Sequence[date]
) -> DataFrame:
    """Compute daily totals (``ds``, ``y``) as of each ``issued_on`` date in ``issue_dates``.

    A row is available from the day after its date or from its ``loaded_at`` date, whichever is later.
    Rows are pre-aggregated before being exploded by issue date, so the fact table is shuffled only once.
    The partial totals are repartitioned into enough partitions for the exploded output.
    """
    configure_task_sizing(facts, copies=len(set(issue_dates)))
    as_of_dates = lit(sorted(set(issue_dates))).cast("array<date>")
    known_from = greatest(
        date_add("ds", 1), col("loaded_at").cast("date"), array_min(as_of_dates)
    )
    by_availability = facts.filter(col("ds") < array_max(as_of_dates)).groupBy(
        *keys, "ds", known_from.alias("known_from")
    )
    exploded = repartition_by_keys(
        by_availability.agg(F.sum("y").alias("y")), keys
    ).withColumn("issued_on", explode(as_of_dates))
    by_issue_date = exploded.filter("known_from <= issued_on").groupBy(
        *keys, "issued_on", "ds"
    )
    return by_issue_date.agg(finite_or_null(F.sum("y")).alias("y"))


def order_by_time(
    df: DataFrame, keys: Sequence[str], descending: bool = False
) -> DataFrame:
    """Sort by key and date, for final output."""
    return df.orderBy(*keys, desc("ds") if descending else asc("ds"))


def head_per_series(
    df: DataFrame, keys: Sequence[str], n: int = 5, descending: bool = True
) -> DataFrame:
    """Return the latest (or earliest) ``n`` rows of each series, with a 1-based row number in ``pos``."""
    window = series_window(keys).orderBy(desc("ds") if descending else asc("ds"))
    return df.withColumn("pos", row_number().over(window)).filter(col("pos") <= n)


def series_length(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each series as ``n_days``."""
    return series_extent(df, keys).select(*keys, "n_days")


def series_extent(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute ``n_days``, ``first_ds`` and ``last_ds`` for each series, along with any ``extra_aggs``."""
    extent_aggs = (
        count("*").alias("n_days"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
    return df.groupBy(*keys).agg(*extent_aggs, *extra_aggs)


def profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each series' date range, missing-date and null counts, and summary statistics.

    Repartitions by key first; otherwise each task would hold partial aggregates for nearly every series.
    """
    return series_extent(
        repartition_by_keys(df, keys),
        keys,
        expr("datediff(max(ds), min(ds)) + 1 - count(*)").alias("n_absent"),
        count_if(isnull("y")).alias("n_missing"),
        avg("y").alias("mean_y"),
        stddev_samp("y").alias("std_y"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
