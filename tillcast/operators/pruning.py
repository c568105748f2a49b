"""Prune a large table to the value range of a smaller one before joining them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def value_range(df: DataFrame, column: str) -> list[Column]:
    """Eagerly compute a column's min and max and return them as literals, which are null if it has no values."""
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    return [lit(bound).cast(df.schema[column].dataType) for bound in bounds]


def filter_to_range(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the range of ``column`` in ``other``, using a predicate that is pushed down to the file scan."""
    return df.filter(col(column).between(*value_range(other, column)))
