"""Checkpointing, partition sizing and skew-safe join helpers for the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, get, lit, transform

from tillcast.operators.skew import salted_join
from tillcast.sources.scratch import materialize

# Upper bound on the in-memory size of a row with a few numeric and key columns.
NARROW_ROW_BYTES = 128

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count (which should scale with the corpus), with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside lambdas."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        # The setting is read at planning time, so add a projection to force a new plan.
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def _fits_broadcast(df: DataFrame, row_bytes: Column | None) -> bool:
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    estimated_bytes = df.agg(
        F.sum(lit(NARROW_ROW_BYTES) if row_bytes is None else row_bytes)
    ).first()[0]
    return (estimated_bytes or 0) <= int(number) * 1024 ** " kmgtp".index(unit or " ")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the session's threshold, or a sort-merge join otherwise.

    Runs a job to estimate the size from the row count, assuming narrow rows.
    """
    return broadcast(df) if _fits_broadcast(df, None) else df.hint("merge")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    row_bytes: Column | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a materialized ``lookup_df`` with few rows per ``join_key``.

    The lookup table is broadcast if its estimated size fits the session's threshold; pass ``row_bytes``
    if its rows are not narrow. Otherwise, hot keys are salted by ``salt_by``. ``sizes`` optionally
    provides precomputed row counts per key in column ``n``.
    """
    if _fits_broadcast(lookup_df, row_bytes):
        return df.join(broadcast(lookup_df), join_key, how)
    return salted_join(
        df,
        lookup_df,
        [join_key],
        salt_by,
        how,
        sizes=None if sizes is None else sizes.select(join_key, "n"),
    )
