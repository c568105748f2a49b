"""Tests for rolling features: shuffled columns and edge-case input."""

from __future__ import annotations

import math
import re

from tests import awkward_chain
from tests.support import day, to_sorted_rows
from tillcast.plans.features import rolling_sales_features


def test_shuffles_only_store_date_and_total(spark, awkward, capsys):
    rolling_sales_features(spark, awkward).explain("formatted")
    columns_per_shuffle = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
    )
    assert columns_per_shuffle == ["3", "3"]


def test_handles_nulls_date_gaps_and_duplicates(spark, tmp_path):
    # Synthetic ledger in which every line is duplicated.
    sales = [
        (1, day(0), 1.0),
        (1, day(1), None),
        (1, day(2), math.nan),
        (1, day(7), 3.0),
        (1, day(28), 5.0),
    ]
    sales += [(1, day(57), 7.0), (2, day(1), 9.0), (None, day(0), 9.0), (1, None, 9.0)]
    lines = [
        (i, ds, store, "food", amount, awkward_chain.BASE_TIMESTAMP)
        for i, (store, ds, amount) in enumerate(sales)
    ]
    awkward_chain.write_rows(
        tmp_path / "sales_ledger.parquet", "sales_ledger", lines * 2
    )
    assert to_sorted_rows(rolling_sales_features(spark, tmp_path)) == [
        (1, day(0), 2.0, None, None, 0, None, None, None),
        (1, day(1), None, 2.0, 2.0, 1, 2.0, 2.0, None),
        (1, day(2), None, 2.0, 2.0, 1, 2.0, 2.0, None),
        (1, day(7), 6.0, 2.0, 2.0, 1, 2.0, 2.0, None),
        (1, day(28), 10.0, None, 4.0, 2, 2.0, 6.0, math.sqrt(8)),
        (1, day(57), 14.0, None, None, 0, None, None, None),
        (2, day(1), 18.0, None, None, 0, None, None, None),
    ]
