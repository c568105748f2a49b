"""Sort-based exact deduplication using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    crc32,
    expr,
    isnotnull,
    lag,
    lit,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    substring,
    when,
)

from tillcast.llm import corpus
from tillcast.llm.execution import (
    broadcast_if_small,
    partition_count,
    checkpoint_and_release_shuffles,
)
from tillcast.llm.ranges import to_sortable_key, find_range_index, sample_splitters

# Length in bytes of the text prefix stored in each splitter (range partition boundary).
SPLITTER_BYTES = 24


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space and return the UTF-8 bytes."""
    # The pattern skips single spaces because they need no replacement.
    return regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ").cast("binary")


def _range_partition_key(content: Column) -> Column:
    """Build a range partition key from the content prefix, plus a checksum to separate texts sharing a prefix."""
    prefix = rpad(F.hex(substring(content, 1, SPLITTER_BYTES)), 2 * SPLITTER_BYTES, "0")
    return concat(prefix, lpad(F.hex(crc32(content)), 8, "0"))


def _sorted_runs(docs: DataFrame, ranges: int) -> DataFrame:
    """Range-partition and sort by content, then annotate each row with its run of consecutive duplicates.

    ``content`` is retained only on the first row of runs that may span multiple partitions.
    """
    content = normalise_whitespace(corpus.text())
    id_sort_key = to_sortable_key(corpus.doc_id())
    splitters = sample_splitters(
        docs, concat(_range_partition_key(content), id_sort_key), ranges
    )
    partitioned_docs = (
        docs.select(corpus.doc_id(), corpus.row_key(), content.alias("content"))
        .withColumn("stem", _range_partition_key(col("content")))
        .withColumn("range", find_range_index(concat("stem", id_sort_key), splitters))
        .withColumn(
            "cut",
            find_range_index(col("stem"), splitters)
            != find_range_index(concat("stem", lit("F")), splitters),
        )
        .drop("stem")
        .repartitionById(ranges, col("range"))
    )
    range_window = Window.partitionBy("range")
    sorted_window = range_window.orderBy("content", asc_nulls_last("doc_id"), "row_key")
    is_run_start = ~lag("content").over(sorted_window).eqNullSafe(col("content"))
    cumulative_window = range_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    run_window = Window.partitionBy("range", "run")
    return (
        partitioned_docs.withColumns(
            {"position": row_number().over(sorted_window), "opens": is_run_start}
        )
        .withColumns(
            {
                "text_sha256": sha2("content", 256),
                "content": expr("IF(opens AND cut, content, NULL)"),
            }
        )
        .withColumn(
            "run", F.max(when(col("opens"), col("position"))).over(cumulative_window)
        )
        .withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )


def exact_copies(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Group documents whose text is identical after whitespace normalisation.

    Sampled splitters divide the normalised text into ``ranges`` partitions (by default, the shuffle
    partition count). Spark's external sort makes duplicates adjacent, and each text is compared in
    full with the previous one, so equality never relies on a hash. Splitters also include an ID, so
    large duplicate groups span partitions and are merged by comparing the first text of each run.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text) and ``row_key``. Null and empty texts form one
    group. Exactly one row per group is kept, even among identical rows. ``keep_id`` is null only if
    every ID in the group is null.
    """
    runs = checkpoint_and_release_shuffles(
        _sorted_runs(docs, ranges or partition_count(docs.sparkSession))
    )
    content_window = Window.partitionBy("content")
    boundary_runs = runs.filter(isnotnull("content")).select(
        "range",
        "run",
        F.min("run_id").over(content_window).alias("whole_id"),
        F.sum("run_size").over(content_window).alias("whole_size"),
        F.min("range").over(content_window).alias("first_range"),
    )
    return runs.join(
        broadcast_if_small(boundary_runs), ["range", "run"], "left"
    ).select(
        "doc_id",
        coalesce("whole_id", "run_id").alias("keep_id"),
        coalesce("whole_size", "run_size").alias("group_size"),
        (col("opens") & (col("range") == coalesce("first_range", "range"))).alias(
            "kept"
        ),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using :func:`exact_copies`, preserving all columns."""
    return corpus.filter_kept_rows(docs, exact_copies(docs))
