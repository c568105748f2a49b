"""Pack each series into a single row, the input format of the per-series models.

A packed row holds ``history`` and ``holdout`` as arrays of (``ds``, ``y``, ...), sorted by date.
Only the history is sent to Python. The keys and the holdout stay in the same row in the JVM, so the
fitted coefficients are attached without a join. Row size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillcast.functions.numeric import is_finite
from tillcast.operators.cleaning import DEFAULT_OUTLIER_RULE, OutlierRule, label_days
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON


def prepare_days_for_fitting(
    totals: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
) -> DataFrame:
    """Repartition by series key so that fitting uses all cores, then label history and holdout days."""
    return label_days(repartition_by_keys(totals, keys), keys, horizon, rule)


def label_all_as_history(series: DataFrame) -> DataFrame:
    """Label every row with a date and a finite value as history, with no cleaning and no holdout."""
    return series.withColumns(
        {"is_history": is_finite("y") & isnotnull("ds"), "is_holdout": lit(False)}
    )


def pack_series(
    days: DataFrame, keys: Sequence[str], extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate labelled days into one row per series with ``history``, ``holdout`` and ``n_history``.

    ``extra_cols`` are added to each day's struct after ``ds`` and ``y``.
    """

    def collect_sorted_rows(flag_col: str) -> Column:
        return sort_array(
            collect_list(when(col(flag_col), struct("ds", "y", *extra_cols)))
        )

    return days.groupBy(*keys).agg(
        collect_sorted_rows("is_history").alias("history"),
        collect_sorted_rows("is_holdout").alias("holdout"),
        count_if("is_history").alias("n_history"),
    )


def last_history_date() -> Column:
    """Return the last date of a packed history, or null if it is empty."""
    return expr("try_element_at(history, -1).ds")


def make_struct_udf(
    batch_fn: Callable[..., list[dict | None]], schema: str
) -> Callable[..., Column]:
    """Wrap ``batch_fn``, which maps Arrow arrays to one dict per row, in an Arrow UDF that returns a struct."""
    struct_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def fit(*columns):
        return pa.array(batch_fn(*columns), arrow_type)

    return arrow_udf(fit, struct_type)
