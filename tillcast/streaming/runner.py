"""Run a streaming query with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.sources.catalog import InputTable
from tillcast.sources.tables import OutputDirectory


def consume_stream(
    table: InputTable,
    source: str,
    batch_handler: Callable[[DataFrame, str], None],
    output: OutputDirectory,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Pass each micro-batch of ``table`` to ``batch_handler``, with a label that is stable across replays.

    The checkpoint is stored in ``output``, alongside the stream's tables. Without the trigger
    interval ``every``, the call returns once all available input has been processed.
    """
    no_batches_seen = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal no_batches_seen
        no_batches_seen = False
        batch_handler(batch_df, f"batch-{batch_id}")

    query = (
        table.stream(output.spark, source, files_per_batch)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output.location}/progress")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if no_batches_seen:
        # Process an empty batch so that the output tables are readable before any data arrives.
        batch_handler(table.empty(output.spark), "empty")
