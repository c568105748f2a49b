"""Approximate results must stay within their rank error bounds, and the accompanying row counts must be exact."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import run_sql
from tillcast.plans.accuracy_sql import PAIRS
from tillcast.plans.common_sql import HISTORY


def sorted_groups(query: str, source: str) -> dict[tuple, np.ndarray]:
    """Run a query and return its last column (a list) as sorted arrays, keyed by the preceding columns."""
    rows = [tuple(row.values()) for row in run_sql(query, source).to_pylist()]
    return {row[:-1]: np.sort(row[-1]) for row in rows}


def assert_near_quantile(
    values: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> None:
    min_rank = np.searchsorted(values, estimate, "left") + 1
    max_rank = np.searchsorted(values, estimate, "right")
    assert min_rank <= max_rank, "the estimate must be one of the values"
    assert max_rank >= math.floor((quantile - rank_error) * len(values))
    assert min_rank <= math.ceil((quantile + rank_error) * len(values))


def assert_valid_fence(row: dict, values: np.ndarray) -> None:
    assert row["n"] == len(values)
    assert_near_quantile(values, row["q1"], 0.25, 0.05)
    assert_near_quantile(values, row["q3"], 0.75, 0.05)
    assert row["upper_fence"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])


def test_approx_store_fences_are_within_rank_error(result, any_chain):
    groups = sorted_groups(f"WITH {HISTORY} SELECT store, ys FROM sorted", any_chain)
    for row in result("outlier_fences_approx", any_chain).to_pylist():
        values = groups.pop((row["store"],))
        assert_valid_fence(row, values)
        assert row["n_kept"] == ((values > 0) & (values <= row["upper_fence"])).sum()
    assert not groups


def test_approx_line_fences_are_within_rank_error(result, any_chain):
    query = """SELECT store, dept, list(sales) FROM sales_ledger
                   WHERE store IS NOT NULL AND isfinite(sales) GROUP BY ALL"""
    groups = sorted_groups(query, any_chain)
    for row in result("line_fences_approx", any_chain).to_pylist():
        values = groups.pop((row["store"], row["dept"]))
        assert_valid_fence(row, values)
        assert row["n_above"] == (values > row["upper_fence"]).sum()
    assert not groups


def test_approx_error_quantiles_are_within_rank_error(result, any_chain):
    errors = sorted_groups(
        f"WITH {PAIRS} SELECT forecaster, list(abs(e)) FROM pairs GROUP BY 1", any_chain
    )
    stores = sorted_groups(
        f"WITH {PAIRS} SELECT forecaster, list(DISTINCT store) FROM pairs GROUP BY 1",
        any_chain,
    )
    for row in result("error_quantiles_approx", any_chain).to_pylist():
        values = errors.pop((row["forecaster"],))
        assert row["n"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_near_quantile(values, row[column], quantile, 0.005)
        assert row["n_stores"] == pytest.approx(
            len(stores[row["forecaster"],]), rel=0.05, abs=1
        )
    assert not errors
