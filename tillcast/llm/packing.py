"""Pack documents into training sequences with little padding by solving a cutting-stock problem."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.cutting_stock import PackingLayout, plan_layout
from tillcast.llm.execution import checkpoint_and_release_shuffles

SLOT_COLUMNS = ["slot_size", "first_rank", "end_rank", "per_sequence", "first_sequence"]


def _broadcast_table(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    """Build a broadcast lookup table for the plan. Its size is bounded by the sequence length, not the chunk count."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(column_names, columns)))))


def _build_slot_table(spark: SparkSession, layout: PackingLayout) -> DataFrame:
    """Build a lookup table that maps ranges of chunk ranks to sequences, with one row per pattern and size."""
    slots, first_ranks, first_sequence = [], np.zeros(len(layout.sizes), np.int64), 0
    for pattern, num_sequences in layout.plan:
        end_ranks = first_ranks + num_sequences * pattern
        slots += [
            (layout.sizes[i], first_ranks[i], end_ranks[i], pattern[i], first_sequence)
            for i in np.flatnonzero(pattern)
        ]
        first_ranks, first_sequence = end_ranks, first_sequence + num_sequences
    return _broadcast_table(spark, slots, SLOT_COLUMNS)


def _split_chunks(
    chunks: DataFrame, parts_by_length: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Split each chunk according to ``parts_by_length``, updating ``start`` and ``ids`` if present."""
    splits = [
        (length, end - part, part)
        for length, parts in parts_by_length.items()
        for part, end in zip(parts, accumulate(parts))
    ]
    split_table = _broadcast_table(
        chunks.sparkSession, splits, ["whole", "skipped", "part"]
    )
    joined = chunks.select(struct("*").alias("piece")).join(
        split_table, expr("piece.length = whole")
    )
    updated_cols = {
        "length": col("part"),
        "start": expr("piece.start + skipped"),
        "ids": expr("substring(piece.ids, int(4 * skipped + 1), int(4 * part))"),
    }
    return joined.select(
        [
            updated_cols.get(name, col("piece")[name]).alias(name)
            for name in chunks.columns
        ]
    )


def _round_up_to_size(length: Column, sizes: np.ndarray) -> Column:
    """Round ``length`` up to the nearest of ``sizes``, which must be in ascending order."""
    size_by_length = np.repeat(sizes, np.diff(sizes, prepend=0))
    return get(
        split(lit(",".join(map(str, [0, *size_by_length]))), ",").cast("array<long>"),
        length.cast("int"),
    )


def _rank_within_size(df: DataFrame) -> DataFrame:
    """Rank the chunks of each size from 0. The window is salted by ``lot`` so a frequent size does not cause skew."""
    cumulative_window = (
        Window.partitionBy("size")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    salt_buckets = df.groupBy("size", "lot").count()
    salt_buckets = salt_buckets.select(
        "size",
        "lot",
        (F.sum("count").over(cumulative_window) - col("count")).alias("before"),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("size", "lot").orderBy("piece")
    )
    return df.join(salt_buckets.hint("merge"), ["size", "lot"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )


def pack_chunks(
    chunks: DataFrame,
    length: int = 4096,
    sizes: int = 512,
    lots: int = 4096,
    max_padding: float = 1.0,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and contiguous.

    ``chunks`` has a ``length`` of 1 to ``length`` tokens per row, as produced by
    :func:`~tillcast.llm.tokens.tokenize_and_chunk`. Only the length histogram is collected to the driver.
    If there are more than ``sizes`` distinct lengths, the rarest are rounded up to their neighbours.
    Column generation chooses the patterns that need the fewest sequences, and the chunks of each size
    are ranked and assigned to the patterns' slots.

    By default chunks are not split. If the padding fraction exceeds ``max_padding``, as when most
    documents are just over half a sequence, the lengths that pack poorly are split further, which
    evaluates ``chunks`` a second time. The result has the selected ``columns`` of the final chunks,
    which must include ``length``. Omit ``ids`` to avoid shuffling them.

    Each size is ranked in ``lots`` salt buckets, hashed from the chunk's columns, so the result is
    deterministic and frequent sizes are spread across tasks. Duplicate rows each get their own slot.
    Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    if min(length, sizes, lots) < 1 or not 0 < max_padding <= 1:
        raise ValueError(
            "length, sizes and lots must be positive, and max_padding lie in (0, 1]."
        )

    def checkpoint_as_struct(df: DataFrame) -> DataFrame:
        return checkpoint_and_release_shuffles(
            df.select(*columns).select(struct("*").alias("piece"))
        )

    chunks = chunks.drop("sequence_id", "offset")
    chunk_length = col("piece.length")
    chunk_structs = checkpoint_as_struct(chunks)
    histogram = dict(
        chunk_structs.groupBy(when(chunk_length.between(1, length), chunk_length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"Every piece must have a length of 1 to {length}.")
    layout = plan_layout(histogram, length, sizes, max_padding)
    if any(len(parts) > 1 for parts in layout.parts.values()):
        chunk_structs = checkpoint_as_struct(_split_chunks(chunks, layout.parts))
    chunk_structs = chunk_structs.withColumns(
        {
            "size": _round_up_to_size(chunk_length, layout.sizes),
            "lot": pmod(xxhash64("piece"), lit(lots)),
        }
    )
    slots = _build_slot_table(chunks.sparkSession, layout)
    assigned = _rank_within_size(chunk_structs).join(
        slots, expr("size = slot_size AND rank >= first_rank AND rank < end_rank")
    )
    assigned = assigned.selectExpr(
        "piece", "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("piece.length"), "piece"
    )
    cumulative_length = F.sum("piece.length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned.withColumn(
        "offset", cumulative_length - col("piece.length")
    ).select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into sequences: ``sequence_id``, ``n_tokens``, the chunk ``offsets``, and ``ids``.

    ``ids`` holds ``length`` little-endian unsigned 32-bit integers, right-padded with ``pad_id``.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
