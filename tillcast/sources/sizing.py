"""Scale the partition count with the size of a fact table to keep task sizes constant.

Spark sizes tasks by compressed bytes. A sales line takes about 6 bytes on disk, but a daily total takes about
100 in a hash table or a sort, so with Spark's defaults one task would hold many millions of daily totals.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import files

# Config key for the on-disk bytes of a fact table per shuffle partition.
PARTITION_BYTES_KEY = "spark.tillcast.partitionBytes"
DEFAULT_PARTITION_BYTES = "4m"

_PARTITIONS_KEY = "spark.tillcast.partitions"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Per-task limits for file scans and shuffle reads, as multiples of the target partition size.
_TASK_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 4,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2,
}

_MAX_FILES_TO_STAT = 100


def _parse_byte_size(value: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df``. With many files, measure their directories, which may overestimate."""
    paths = df.inputFiles()
    if len(paths) > _MAX_FILES_TO_STAT:
        paths = {path.rpartition("/")[0] + "/" for path in paths}
    return sum(files.size(df.sparkSession, path) for path in paths)


def _get_shuffle_partitions_key(spark: SparkSession) -> str:
    """Return the config key for the shuffle partition count. The AQE key applies only if coalescing is enabled."""
    coalesce_enabled = all(
        spark.conf.get(key).strip().lower() == "true" for key in _AQE_COALESCE_KEYS
    )
    return _AQE_INITIAL_PARTITIONS_KEY if coalesce_enabled else _SHUFFLE_PARTITIONS_KEY


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_get_shuffle_partitions_key(spark), None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def get_estimated_partitions(spark: SparkSession) -> int:
    """Return the partition count last estimated by :func:`configure_task_sizing`, or 0 if it has not run."""
    return int(spark.conf.get(_PARTITIONS_KEY, "0"))


def configure_task_sizing(facts: DataFrame, copies: int = 1) -> None:
    """Tune task sizes and shuffle partitions for ``facts``, whose rows a job may replicate ``copies`` times.

    Spark reads these settings at execution time, so they stay set on the session. They only ever change
    toward smaller tasks, and are left unchanged if the table needs at most one partition per core.
    """
    spark = facts.sparkSession
    conf = spark.conf
    cores = spark.sparkContext.defaultParallelism
    partition_bytes = _parse_byte_size(
        conf.get(PARTITION_BYTES_KEY, DEFAULT_PARTITION_BYTES)
    )
    num_partitions = cores * math.ceil(
        copies * _estimate_input_bytes(facts) / partition_bytes / cores
    )
    conf.set(_PARTITIONS_KEY, num_partitions)
    if num_partitions <= cores:
        return
    for key, multiplier in _TASK_LIMITS.items():
        conf.set(
            key, min(_parse_byte_size(conf.get(key)), multiplier * partition_bytes)
        )
    if num_partitions > get_shuffle_partitions(spark):
        conf.set(_get_shuffle_partitions_key(spark), num_partitions)
