"""Tests for aggregating, splitting, cleaning and extending series, using data small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import day, to_sorted_rows, series, create_df
from tillcast.operators import cleaning
from tillcast.operators.series import (
    daily_totals,
    head_per_series,
    order_by_time,
    select_series,
    series_extent,
    series_length,
)
from tillcast.operators.splitting import holdout_split, train_split
from tillcast.operators.timeline import future_frame
from tillcast.sources.catalog import SchemaError

STORE_KEYS = ["store"]


def test_daily_total_is_null_when_all_values_are_null_or_any_is_nan(spark):
    rows = [
        (day(0), 1.0),
        (day(0), math.nan),
        (day(1), None),
        (day(2), None),
        (day(2), 2.0),
        (None, 5.0),
    ]
    totals = daily_totals(
        create_df(spark, rows, "date date, sales double"), [], "date", "sales"
    )
    assert to_sorted_rows(totals) == [
        (day(0), 2, None),
        (day(1), 1, None),
        (day(2), 2, 2.0),
    ]
    assert to_sorted_rows(cleaning.drop_missing(totals)) == [(day(2), 2, 2.0)]


@pytest.mark.parametrize(
    ("rows", "schema"),
    [
        (
            [(datetime(2024, 1, 1, 9), 3), (datetime(2024, 1, 1, 17), 4)],
            "at timestamp_ntz, units int",
        ),
        ([("2024-01-01", 3.0), ("2024-01-01 17:00:00", 4.0)], "at string, units float"),
        ([(day(0), Decimal("0.1"))] * 70, "at date, units decimal(5, 2)"),
    ],
)
def test_daily_totals_accepts_compatible_time_and_numeric_types(spark, rows, schema):
    totals = daily_totals(create_df(spark, rows, schema), [], "at", "units")
    assert to_sorted_rows(totals.select("ds", "y")) == [(day(0), 7.0)]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    facts = create_df(spark, [], "date boolean, sales string")
    with pytest.raises(
        SchemaError, match="store is missing.*date is boolean.*sales is string"
    ):
        daily_totals(facts, STORE_KEYS, "date", "sales")


def test_split_horizon_is_measured_in_rows(spark):
    df = series(spark, {1: [5] * 15, 2: [5] * 10 + [None], 3: [5] * 10, 4: [5] * 3})
    assert to_sorted_rows(series_length(train_split(df, STORE_KEYS), STORE_KEYS)) == [
        (1, 5),
        (2, 1),
    ]
    assert to_sorted_rows(series_length(holdout_split(df, STORE_KEYS), STORE_KEYS)) == [
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 3),
    ]
    assert to_sorted_rows(
        series_extent(select_series(holdout_split(df, STORE_KEYS), store=1), STORE_KEYS)
    ) == [(1, 10, day(5), day(14))]


def test_lower_fence_is_exclusive_and_upper_fence_is_inclusive(spark):
    df = cleaning.drop_missing(
        series(
            spark, {None: [None, math.nan, -5, 0, 10, 11, 12, 13, 14, 15, 20, 35, 36]}
        )
    )
    fences = cleaning.outlier_fences(cleaning.compute_quartiles(df, STORE_KEYS))
    assert to_sorted_rows(fences) == [(None, 11, 10.0, 20.0, 10.0, 0.0, 35.0)]
    for cleaned_df in (
        cleaning.remove_outliers(df, STORE_KEYS, fences),
        cleaning.remove_outliers(df, STORE_KEYS),
    ):
        assert [y for _, _, y in to_sorted_rows(cleaned_df)] == [
            10,
            11,
            12,
            13,
            14,
            15,
            20,
            35,
        ]


def test_outlier_rule_is_configurable(spark):
    df = series(spark, {1: [-5, 0, 10, 11, 12, 13, 14, 15, 20, 35, 36]})
    cleaned_df = cleaning.training_history(
        df, STORE_KEYS, horizon=0, rule=cleaning.OutlierRule(k=0, lower=-1)
    )
    assert [y for _, _, y in to_sorted_rows(cleaned_df)] == [
        0,
        10,
        11,
        12,
        13,
        14,
        15,
        20,
    ]


def test_future_frame_extends_from_last_date_across_leap_day(spark):
    history_dates = [date(2024, 2, 25), date(2024, 2, 27)]
    future_rows = [
        (date(2024, 2, 28), 1),
        (date(2024, 2, 29), 2),
        (date(2024, 3, 1), 3),
    ]
    df = create_df(spark, [(ds,) for ds in history_dates], "ds date")
    assert (
        to_sorted_rows(future_frame(df, [], 3))
        == [(ds, 0) for ds in history_dates] + future_rows
    )
    assert to_sorted_rows(future_frame(df, [], 3, include_history=False)) == future_rows
    assert to_sorted_rows(future_frame(df, [], 0)) == [(ds, 0) for ds in history_dates]


def test_head_per_series_and_order_by_time_support_both_directions(spark):
    df = series(spark, {2: [4, 5], 1: [1, 2, 3]})
    assert [
        row.y
        for row in order_by_time(
            head_per_series(df, STORE_KEYS, 2), STORE_KEYS, descending=True
        ).collect()
    ] == [3, 2, 5, 4]
    assert [
        row.y
        for row in order_by_time(
            head_per_series(df, STORE_KEYS, 2, descending=False), STORE_KEYS
        ).collect()
    ] == [1, 2, 4, 5]


def test_preview_is_sorted_by_store_and_position(result, awkward):
    preview = [
        (row["store"], row["pos"])
        for row in result("newest_days_preview", awkward).to_pylist()
    ]
    assert preview == sorted(preview)


SALES_STRATEGY = st.one_of(
    st.none(),
    st.sampled_from([math.nan, math.inf, 1000.0]),
    st.integers(-3, 20).map(float),
)
LINES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]), st.integers(0, 14).map(day), SALES_STRATEGY
    ),
    max_size=60,
)


@settings(
    max_examples=15,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
    derandomize=True,
)
@given(lines=LINES_STRATEGY, horizon=st.integers(0, 4), partitions=st.integers(1, 5))
def test_labels_match_python_reference_implementation(
    spark, lines, horizon, partitions
):
    expected = set()
    for key in {key for key, _, _ in lines}:
        dates = sorted({ds for line_key, ds, _ in lines if line_key == key})
        values = {
            ds: [
                y
                for line_key, line_date, y in lines
                if (line_key, line_date) == (key, ds) and y is not None
            ]
            for ds in dates
        }
        train_dates = dates[: max(len(dates) - horizon, 0)]
        train_totals = {
            ds: sum(values[ds])
            for ds in train_dates
            if values[ds] and math.isfinite(sum(values[ds]))
        }
        sorted_totals = sorted(train_totals.values()) or [0.0]
        q1, q3 = (
            sorted_totals[math.ceil(len(sorted_totals) * quantile) - 1]
            for quantile in (0.25, 0.75)
        )
        expected |= {
            (
                key,
                ds,
                ds not in train_dates,
                0 < train_totals.get(ds, 0) <= q3 + 1.5 * (q3 - q1),
            )
            for ds in dates
        }

    facts = create_df(spark, lines, "shop string, date date, sales double").repartition(
        partitions
    )
    labelled = cleaning.label_days(
        daily_totals(facts, ["shop"], "date", "sales"), ["shop"], horizon
    )
    actual = to_sorted_rows(labelled.select("shop", "ds", "is_holdout", "is_history"))
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: train_split(df, STORE_KEYS, -1),
        lambda df: future_frame(df, STORE_KEYS, -1),
        lambda df: cleaning.OutlierRule(relative_error=1),
        lambda df: cleaning.count_fact_outliers(
            df.withColumn("sales", col("y")), STORE_KEYS, "sales", 0
        ),
    ],
)
def test_invalid_parameters_raise_value_error(spark, misuse):
    with pytest.raises(ValueError):
        misuse(series(spark, {1: [1]}))
