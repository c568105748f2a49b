"""Build suffix arrays by two-stage sorting and use them to find repeated substrings.

The sort follows Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.kernels.arrays import find_run_starts, raw_bytes, slice_batches

# Target bytes of text per suffix array. Rows with the same ``home`` key are never split across shards.
SHARD_BYTES = 1 << 19

# Number of suffixes whose prefixes are materialised per chunk.
SLAB = 1 << 13


def _suffix_prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-padded view of the first ``depth`` bytes of every suffix."""
    return sliding_window_view(np.concatenate((data, np.zeros(depth, np.uint8))), depth)


def _find_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Return the positions of suffixes whose first run of equal bytes is followed by a greater byte."""
    run_starts = find_run_starts(data)
    is_s_type = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.flatnonzero(np.repeat(is_s_type, np.diff(run_starts, append=len(data))))


def _sort_directly(
    prefixes: np.ndarray, suffixes: np.ndarray, shared_len: int = 0
) -> np.ndarray:
    """Sort suffixes that share their first ``shared_len`` bytes.

    Large inputs are sorted on the next eight bytes as an integer key, then recursively chunk by chunk.
    """
    depth = prefixes.shape[1]
    if shared_len >= depth:
        return suffixes
    if len(suffixes) <= 2 * SLAB:
        return suffixes[
            np.argsort(prefixes[suffixes].view(f"V{depth}").ravel(), kind="stable")
        ]
    key_offset = min(shared_len, depth - 8)
    keys = (
        prefixes[suffixes, key_offset : key_offset + 8]
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    is_large_run = np.diff(run_starts, append=len(keys)) > SLAB
    chunks = np.split(
        suffixes[order],
        run_starts[find_run_starts(run_starts // SLAB, is_large_run)][1:],
    )
    return np.concatenate(
        [_sort_directly(prefixes, chunk, shared_len + 8) for chunk in chunks]
    )


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by their first ``depth`` bytes (``depth`` must be at least 8).

    Only S-type suffixes, which are smaller than their successors, are sorted directly. Every other suffix
    sorts after its successor, so one pass over the first-byte buckets induces their order.
    """
    s_suffixes = _sort_directly(
        _suffix_prefixes(data, depth), _find_s_type_suffixes(data)
    )
    s_offsets = np.searchsorted(data[s_suffixes], np.arange(257))
    prev_bytes = np.concatenate(([-1], data[:-1]), dtype=np.int16)
    induced = [[s_suffixes[:0]] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        parts = [np.concatenate(induced[byte])]
        while len(parts[-1]):
            parts.append(parts[-1][prev_bytes[parts[-1]] == byte] - 1)
        bucket = np.concatenate(
            [*parts, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
        )
        buckets.append(bucket)
        l_suffixes = bucket[prev_bytes[bucket] > byte] - 1
        l_suffixes = l_suffixes[np.argsort(data[l_suffixes], kind="stable")]
        run_starts = find_run_starts(data[l_suffixes]).tolist()
        for start, end in zip(run_starts, [*run_starts[1:], len(l_suffixes)]):
            induced[data[l_suffixes[start]]].append(l_suffixes[start:end])
    return np.concatenate(buckets)


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth``.

    Every suffix must be at least ``depth`` bytes long.
    """
    prefixes = _suffix_prefixes(data, depth)
    lengths = []
    for start in range(0, len(suffixes), SLAB):
        chunk = prefixes[suffixes[start : start + SLAB + 1]]
        mismatches = chunk[1:] != chunk[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lengths.append(
            np.where((first_mismatch > 0) | mismatches[:, 0], first_mismatch, depth)
        )
    return np.concatenate(lengths)


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of repeated ``length``-byte substrings that do not cross a row boundary."""
    fits_in_row = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= length
    )
    suffixes = suffix_array(data, length)
    suffixes = suffixes[fits_in_row[suffixes]]
    matches_next = common_prefix_lengths(data, suffixes, length) == length
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[:-1][matches_next]] = is_repeated[
        suffixes[1:][matches_next]
    ] = True
    return np.flatnonzero(is_repeated)


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``home`` into shards, keeping rows with the same ``home`` together."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "bytes", SHARD_BYTES):
        last_group_start = int(find_run_starts(batch["home"].to_numpy())[-1])
        if last_group_start or pending and pending[-1]["home"][0] != batch["home"][0]:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def find_repeats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``key``, ``start`` and ``end`` of each span of repeated substrings.

    Each input row is a text segment with its occurrence count in ``n``.
    """
    for shard in _iter_shards(batches):
        segments = shard["bytes"].combine_chunks()
        data, offsets = raw_bytes(
            pa.concat_arrays([segments, segments.filter(shard["n"].to_numpy() > 1)])
        )
        positions = find_repeat_starts(data, offsets, length)
        positions = positions[positions < offsets[len(segments)]]
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        rows = np.searchsorted(offsets, positions[run_starts], side="right") - 1
        starts = positions[run_starts] - offsets[rows]
        ends = starts + np.diff(run_starts, append=len(positions)) + length - 1
        yield pa.record_batch(
            {
                "key": shard["key"].combine_chunks().take(rows),
                "start": starts,
                "end": ends,
            }
        )
