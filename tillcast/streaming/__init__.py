"""Structured Streaming jobs that incrementally update stored tables.

Sales can arrive months late and must still be counted, and duplicates must be detected however far
apart they arrive. No watermark could safely expire this state, so it is kept in the stored tables
rather than on the executors. Each micro-batch is pre-aggregated and then merged under its batch ID,
which makes replays after a restart idempotent.

Every job is a function ``(spark, source, *, options) -> DataFrame``. It processes all available input,
at most ``files_per_batch`` files at a time, and returns its table. Run it again with the same
``output`` to resume, or pass a trigger interval as ``every`` (such as "1 minute") to keep it running.
"""
