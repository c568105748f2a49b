"""Each task should sort its series once, because every additional sort buffers all of the rows again."""

from __future__ import annotations

import re

from tests.support import final_plan, series
from tillcast.cli import discover_jobs
from tillcast.operators.diagnostics import autocorrelation


def assert_sorted_once_before_rows_are_added(spark, source: str, job: str) -> None:
    operators = re.findall(
        r"\b(Sort|Generate) ", final_plan(discover_jobs()[job](spark, source))
    )
    # A physical plan lists operators in reverse execution order.
    assert operators.count("Sort") == 1 and operators[-1] == "Sort"


def test_weekday_median_imputation_sorts_once(spark, awkward):
    assert_sorted_once_before_rows_are_added(spark, awkward, "impute_weekday_median")


def test_trend_and_weekday_effects_share_one_sort(spark, awkward):
    assert_sorted_once_before_rows_are_added(spark, awkward, "weekly_decomposition")


def test_both_unit_root_regressions_share_one_sort(spark, awkward):
    assert_sorted_once_before_rows_are_added(spark, awkward, "stationarity_test")


def test_autocorrelation_sorts_once_before_padding_and_once_after(spark, awkward):
    unsorted_df = series(spark, {1: [3, 1, 4, 1, 5], 2: [9, 2, 6]})
    for acf_df in (
        discover_jobs()["autocorrelation_by_lag"](spark, awkward),
        autocorrelation(unsorted_df, ["store"], 2),
    ):
        assert re.findall(r"\b(Sort|Generate) ", final_plan(acf_df)) == [
            "Generate",
            "Sort",
            "Generate",
            "Sort",
        ]
