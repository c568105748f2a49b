"""Joins and aggregations that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.sources.sizing import get_shuffle_partitions, get_estimated_partitions

# Maximum number of rows per key that a single task should process.
ROWS_PER_TASK = 1_000_000

# A hot key must also exceed this fraction of all rows. Fewer than 1 / HOT_KEY_FRACTION keys can
# qualify, which bounds the size of the broadcast hot-key list.
HOT_KEY_FRACTION = 1e-5


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on null-safe key equality and any additional ``conditions``.

    Spark reshuffles both sides of a null-safe join, which is also the plan shape that adaptive query
    execution (AQE) needs to split skewed partitions. If ``keys`` is empty, ``right`` must have a single row.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    on = [
        *(expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items()),
        *conditions,
    ]
    return left.join(right.withColumnsRenamed(aliases), on or lit(True), how).drop(
        *aliases.values()
    )


def target_partition_count(spark: SparkSession) -> int:
    """Return a partition count that uses all cores and scales with the fact table being aggregated.

    On a cluster, the configured shuffle partition count is also a lower bound, as executors may still be starting.
    """
    sc = spark.sparkContext
    shuffle_partitions = (
        0 if sc.master.startswith("local") else get_shuffle_partitions(spark)
    )
    return max(
        sc.defaultParallelism, shuffle_partitions, get_estimated_partitions(spark)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all cores before work that is expensive relative to its input size.

    AQE coalesces partitions by byte size and would otherwise leave very few tasks. Spark may skip
    the repartition if the input was just shuffled on the same keys.
    """
    return (
        df.repartition(target_partition_count(df.sparkSession), *keys) if keys else df
    )


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``, along with any ``extra_aggs``. The ordering must have no ties.

    Uses an aggregation, so a hot key is reduced map-side to one row per task before the shuffle.
    """
    max_by_exprs = [
        expr(f"max_by(`{name}`, _order) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return (
        df.withColumn("_order", struct(*order_by))
        .groupBy(*keys)
        .agg(*max_by_exprs, *extra_aggs)
    )


def _find_hot_keys(sizes: DataFrame, rows_per_task: int) -> DataFrame:
    relative_threshold = sizes.agg(F.sum("n") * HOT_KEY_FRACTION).scalar()
    return sizes.filter(col("n") > greatest(lit(rows_per_task), relative_threshold))


def with_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_task: int,
    sizes: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a :func:`salted_join`, each with the additional join key ``_salt``."""
    if sizes is None:
        sizes = df.groupBy(*keys).agg(count("*").alias("n"))
    hot_keys = _find_hot_keys(sizes, rows_per_task).select(
        *keys, ceil(col("n") / rows_per_task).alias("_parts")
    )
    num_buckets = coalesce("_parts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df, replicated_df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join of ``df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    A hot key's rows are hashed on ``salt_by`` into a number of buckets proportional to its row count,
    and its lookup row is replicated to each bucket. Other keys are not replicated. Pass ``sizes``, with
    an upper bound ``n`` on each key's row count, to skip counting. ``lookup_df`` is never broadcast
    because its rows may be far larger than Spark estimates.
    """
    salted_df, replicated_df = with_salt(
        df, lookup_df, keys, salt_by, rows_per_task, sizes
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def clamp_around_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Clamp ``value_col`` for hot keys so that an exact ``median`` scales to groups of any size.

    Spark's median holds all distinct values of a group in one task. For hot keys, approximate percentiles
    give a narrow range guaranteed to contain the middle values, and all other values are clamped to it.
    The median is unchanged, and only about 0.1% of the distinct values remain.
    """
    accuracy = 10_000
    margin = min(0.5, 4 / accuracy + 2 / rows_per_task)
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    hot_keys = _find_hot_keys(
        df.groupBy(*keys).agg(count(value_col).alias("n"), bounds.alias("_band")),
        rows_per_task,
    )
    clamped = least(greatest(value_col, get("_band", 0)), get("_band", 1))
    df_with_bounds = null_safe_join(df, broadcast(hot_keys.drop("n")), keys, "left")
    return df_with_bounds.withColumn(
        value_col, when(isnotnull(value_col), clamped)
    ).drop("_band")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_size: int = 32_768,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    This is a skew-safe ``lag``. The first ``order_by`` column must be an integer and splits each key's rows
    into blocks. Blocks are sorted independently, and only the last row of each is carried over to the next.
    """
    block_keys = [*keys, "_block"]
    rows = df.withColumns(
        {"_block": floor(col(order_by[0]) / block_size), "_row": struct(*columns)}
    )
    last_rows = rows.groupBy(*block_keys).agg(
        max_by("_row", struct(*order_by)).alias("_row")
    )
    boundary_rows = last_rows.select(
        *block_keys,
        lag("_row").over(Window.partitionBy(*keys).orderBy("_block")).alias("_before"),
    )
    rows = rows.withColumn(
        "previous", lag("_row").over(Window.partitionBy(*block_keys).orderBy(*order_by))
    )
    return null_safe_join(rows, boundary_rows, block_keys).select(
        *df.columns, coalesce("previous", "_before").alias("previous")
    )
