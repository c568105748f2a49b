"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

A suffix array over the whole corpus does not fit on one machine, so the corpus is sharded such that
equal substrings are always co-located. Each window of the target length derives an anchor from its own
bytes. A window whose anchor occurs once is unique and is skipped. All others are routed by their
anchor's shard key (``home``), and the segments in each shard are suffix-sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm import corpus
from tillcast.llm.execution import (
    let,
    skew_safe_join,
    partition_count,
    checkpoint_and_release_shuffles,
)
from tillcast.llm.kernels import anchors, suffixes


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how work is sharded. They do not affect the result.

    Texts are read in chunks of ``chunk_bytes``. An anchor that occurs at most ``few`` times is sharded
    by one of the chunks that contain it, so a long duplicated passage is shuffled as one segment. A
    more frequent anchor gets its own shard. If that shard would exceed ``home_bytes``, the anchor is a
    hot key, and its distinct segments are resharded by longer anchors and finally by the whole window.
    """

    chunk_bytes: int = 1 << 15
    few: int = 24
    home_bytes: int = 2 << 20


def _merge_spans(
    spans: DataFrame, start_col: str, end_col: str, *group_cols: str
) -> DataFrame:
    """Merge adjacent or overlapping spans that have the same ``key`` and ``group_cols`` values."""
    window = Window.partitionBy("key", *group_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.withColumn(
        "opening",
        when(coalesce(prev_max_end < col(start_col), lit(True)), col(start_col)),
    )
    # The default window frame includes tied rows, so it does not matter which of them starts the merged span.
    forward_filled = with_starts.withColumn("opening", F.max("opening").over(window))
    return forward_filled.groupBy(
        "key", *group_cols, col("opening").alias(start_col)
    ).agg(F.max(end_col).alias(end_col))


def _extract_candidate_segments(
    texts: DataFrame, length: int, anchor_length: int, sharding: ShardingConfig
) -> DataFrame:
    """Extract the windows whose anchors repeat. Each is in exactly one segment, which has one shard key (``home``)."""
    chunk_bytes = sharding.chunk_bytes
    offsets = explode(sequence(lit(0), F.length("bytes") - length, lit(chunk_bytes)))
    chunks = texts.filter(F.length("bytes") >= length).withColumn("offset", offsets)
    chunks = chunks.withColumn(
        "bytes", substring("bytes", col("offset") + 1, chunk_bytes + length - 1)
    )
    runs = chunks.mapInArrow(
        lambda batches: anchors.find_anchor_runs(batches, length, anchor_length),
        "key string, anchor long, first long, stop long, n long",
    ).withColumn("chunk", expr(f"first DIV {chunk_bytes}"))

    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("n").alias("n"), F.min(xxhash64("key", "chunk")).alias("home")
    )
    is_rare = col("n") <= sharding.few
    is_hot_key = (
        ~is_rare
        & (col("n") * 2 * length > sharding.home_bytes)
        & lit(anchor_length < length)
    )
    shard_key = when(is_rare, col("home")).otherwise(col("anchor"))
    anchor_shards = checkpoint_and_release_shuffles(
        anchor_counts.filter("n > 1").withColumns(
            {"home": shard_key, "crowded": is_hot_key}
        )
    )

    routed_runs = skew_safe_join(
        runs.drop("n"), anchor_shards.drop("n"), "anchor", "key", sizes=anchor_shards
    )
    # Leave hot-key runs unmerged, so that most of them are identical and can be deduplicated.
    routed_runs = routed_runs.withColumn("chunk", expr("IF(crowded, first, chunk)"))
    regions = _merge_spans(routed_runs, "first", "stop", "chunk", "home", "crowded")
    regions_by_key = regions.groupBy("key").agg(
        collect_list(struct("home", "crowded", "first", "stop")).alias("regions")
    )
    segment_bytes = substring(
        "bytes",
        (col("first") + 1).cast("int"),
        expr(f"int(stop - first + {length - 1})"),
    )
    segments = texts.join(
        checkpoint_and_release_shuffles(regions_by_key).hint("merge"), "key"
    ).select("key", "bytes", inline("regions"))
    return (
        segments.withColumn("bytes", segment_bytes)
        .withColumn("piece", sha2("bytes", 256))
        .drop("stop")
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Return the maximal spans (``key``, ``start``, ``end``) of repeated windows in ``texts`` (``key``, ``bytes``)."""
    segments = checkpoint_and_release_shuffles(
        _extract_candidate_segments(texts, length, anchor_lengths[0], sharding)
    )
    distinct_segments = segments.groupBy(
        col("piece").alias("key"), "home", "crowded"
    ).agg(count("*").alias("n"), any_value("bytes").alias("bytes"))
    shards = distinct_segments.filter("NOT crowded").repartition(
        partition_count(texts.sparkSession), "home"
    )
    repeats = shards.sortWithinPartitions("home").mapInArrow(
        lambda batches: suffixes.find_repeats(batches, length),
        "key string, start long, end long",
    )
    if not segments.filter("crowded").isEmpty():
        # Two copies of a segment are enough to detect that it repeats.
        hot_segments = distinct_segments.filter("crowded").select(
            "key", explode(expr("array_repeat(bytes, int(least(n, 2)))"))
        )
        repeats = repeats.union(
            _find_repeated_spans(
                checkpoint_and_release_shuffles(hot_segments.toDF("key", "bytes")),
                length,
                anchor_lengths[1:],
                sharding,
            )
        )
    repeats = checkpoint_and_release_shuffles(repeats.withColumnRenamed("key", "piece"))
    segment_spans = skew_safe_join(
        segments.select("key", "piece", "first"), repeats, "piece", "key"
    )
    return _merge_spans(
        segment_spans.selectExpr("key", "first + start AS start", "first + end AS end"),
        "start",
        "end",
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans``, which must be in ascending order, from ``content``."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(content)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(
            content, (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")


def remove_repeats(
    docs: DataFrame, length: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8, and substrings never cross document boundaries. Repeats within one
    document count, even if they overlap, and all occurrences are removed, including the first.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges in
    ascending order, each with ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes, which
    may begin or end mid-character). Nothing is removed from a text shorter than ``length``, such as a
    null or empty one. Duplicate rows count as repeats of each other.
    """
    if length < 8:
        raise ValueError("length must be 8 bytes or more.")
    texts = docs.select(
        corpus.doc_id(),
        corpus.row_key().alias("key"),
        corpus.text().cast("binary").alias("bytes"),
    )
    anchor_lengths = sorted(
        {max(8, int(length * fraction)) for fraction in (0.32, 0.88, 1)}
    )
    spans = _find_repeated_spans(texts.drop("doc_id"), length, anchor_lengths, sharding)
    spans = checkpoint_and_release_shuffles(
        spans.groupBy("key").agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
    )
    with_spans = texts.join(spans.hint("merge"), "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    remaining_bytes = let(
        col("bytes"), lambda content: _remove_spans(content, col("spans"))
    )
    return with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )
