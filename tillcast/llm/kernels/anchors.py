"""Select a content-defined anchor substring for each text window, so identical windows share an anchor.

These are the minimizers of Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillcast.llm.kernels.arrays import (
    find_run_starts,
    splitmix64,
    raw_bytes,
    slice_batches,
)

SLICE_BYTES = 1 << 17

POSITION_BITS = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_anchor_runs(
    batches: Iterable[pa.RecordBatch], window_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive ``window_length``-byte windows that share an anchor.

    Each input row holds the ``bytes`` of text ``key`` starting at ``offset``, and must span at least one
    window. Each output row covers the windows starting in [``first``, ``stop``), with their ``anchor``
    hash and the number of positions ``n`` at which it was selected.
    """
    for batch in slice_batches(batches, "bytes", SLICE_BYTES):
        data, offsets = raw_bytes(batch["bytes"])
        eight_grams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        ranks = eight_grams * np.uint64(
            0x9E3779B97F4A7C15
        ) & ~POSITION_BITS | np.arange(len(eight_grams), dtype=np.uint64)
        minimizers = _sliding_minimum(ranks, window_length - anchor_length + 1)

        starts = np.sort(np.concatenate((find_run_starts(minimizers), offsets[:-1])))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - window_length + 1
        )
        starts, stops, rows = (
            column[starts < stops] for column in (starts, stops, rows)
        )

        positions = (minimizers[starts] & POSITION_BITS).astype(np.int64)
        anchors = np.zeros(len(positions), np.uint64)
        for byte_offset in range(0, anchor_length, 8):
            anchors = splitmix64(
                anchors ^ eight_grams[positions + min(byte_offset, anchor_length - 8)]
            )

        # Periodic text repeats the same run. Merge the repeats up to a bounded length, but exclude the
        # boundary runs, which overlap the surrounding text and would make every merged segment distinct.
        group_starts = find_run_starts(
            rows,
            anchors,
            stops - starts,
            eight_grams[stops + window_length - 9],
            (starts - offsets[rows]) // window_length,
        )
        run_counts = np.diff(group_starts, append=len(rows))
        shift = (batch["offset"].to_numpy() - offsets[:-1])[rows[group_starts]]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[group_starts]),
                "anchor": anchors[group_starts].view(np.int64),
                "first": starts[group_starts] + shift,
                "stop": stops[group_starts + run_counts - 1] + shift,
                "n": run_counts,
            }
        )
