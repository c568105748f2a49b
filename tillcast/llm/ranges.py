"""Range partitioning by sampled splitters, exposing the range index as a column for window functions.

Keys are short hexadecimal strings. The splitters are fixed before any row is partitioned, so a
retried task assigns its rows to the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    lpad,
    split,
    when,
)

SAMPLES_PER_RANGE = 40


def to_sortable_key(number: Column) -> Column:
    """Encode the long ``number`` as an order-preserving string key, with nulls last."""
    unsigned = lpad(F.hex(number.bitwiseXOR(lit(-(2**63)))), 17, "0")
    return coalesce(unsigned, lit("1"))


def sample_splitters(df: DataFrame, key: Column, num_ranges: int) -> list[str]:
    """Sample up to ``num_ranges - 1`` ascending keys that split ``df`` into ranges of roughly equal size."""
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1))
    keys = sorted(row[0] for row in df.sample(fraction, seed=0).select(key).collect())
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def find_range_index(key: Column, splitters: Sequence[str]) -> Column:
    """Return the number of ``splitters`` less than ``key``, using binary search."""
    if not splitters:
        return lit(0)
    bounds = split(lit(",".join(splitters)), ",")
    steps = array(
        *[lit(1 << bit) for bit in reversed(range(len(splitters).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) < key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
