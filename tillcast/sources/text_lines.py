"""Read text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one row per line: ``file_name``, 1-based ``line_no`` and ``raw_line``.

    Lines are numbered within each file block and then offset by the line count of the preceding
    blocks, so a very large file is never numbered by a single task.
    """
    block_keys = ["file_name", "block_start"]
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .count()
        .select(*block_keys, (running_count - col("count")).alias("lines_before"))
    )
    block_line_no = row_number().over(
        Window.partitionBy(*block_keys).orderBy("read_order")
    )
    return lines.join(offsets, block_keys).select(
        "file_name", (col("lines_before") + block_line_no).alias("line_no"), "raw_line"
    )
