"""Compute MinHash signatures of word shingles, and prune and verify candidate pairs within a tile of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.kernels.arrays import (
    to_binary_array,
    counts_to_offsets,
    find_run_starts,
    to_list_array,
    splitmix64,
    raw_bytes,
    slice_batches,
    spans,
    split_words,
)

# Number of MinHash values compared in each pruning step.
PRUNING_STEP_SIZE = 32

SLICE_BYTES = 1 << 20


def _shingle_words(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, Iterator[np.ndarray], np.ndarray]:
    """Return the distinct words, an array of word codes per position in a shingle, and per-text shingle offsets.

    Codes start at 1. Texts with fewer than ``shingle_size`` words are padded with 0.
    """
    words, codes, offsets = split_words(pc.utf8_lower(texts))
    lengths = np.maximum(np.diff(offsets), shingle_size)
    padded = np.insert(codes + 1, np.repeat(offsets[1:], lengths - np.diff(offsets)), 0)
    starts = spans(counts_to_offsets(lengths)[:-1], lengths - shingle_size + 1)
    return (
        words,
        (padded[offset:][starts] for offset in range(shingle_size)),
        counts_to_offsets(lengths - shingle_size + 1),
    )


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, columns, offsets = _shingle_words(texts, shingle_size)
    data, word_offsets = raw_bytes(words)
    indexed_bytes = (
        spans(np.zeros(len(words), np.int64), np.diff(word_offsets)) << 8 | data
    )
    word_hashes = np.zeros(len(words) + 1, np.uint64)
    word_hashes[1:] = splitmix64(
        np.add.reduceat(splitmix64(indexed_bytes.view(np.uint64)), word_offsets[:-1])
    )
    weights = splitmix64(np.arange(shingle_size, dtype=np.uint64)) | 1
    return (
        splitmix64(
            sum(
                (word_hashes * weight)[codes] for weight, codes in zip(weights, columns)
            )
        ),
        offsets,
    )


def compute_signatures(
    batches: Iterable[pa.RecordBatch],
    shingle_size: int,
    num_bands: int,
    rows_per_band: int,
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with a digest of its shingles, its LSH band keys and a sketch of one byte per MinHash value."""
    seeds = splitmix64(
        np.arange(num_bands * rows_per_band, dtype=np.uint64) + (1 << 32)
    )
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        shingles, offsets = _shingle_hashes(batch["text"], shingle_size)
        digests = np.stack(
            [
                np.add.reduceat(lane, offsets[:-1])
                for lane in (shingles, splitmix64(shingles))
            ],
            axis=1,
        )
        hashes32 = shingles.astype(np.uint32) | 1
        minima = [
            np.minimum.reduceat(hashes32 * factor, offsets[:-1])
            for factor in seeds.astype(np.uint32) | 1
        ]
        signatures = splitmix64(np.stack(minima, axis=1) + seeds)
        band_keys = signatures.reshape(-1, rows_per_band).sum(axis=1).view(np.int64)
        yield (
            batch.drop_columns("text")
            .append_column("content", to_binary_array(digests))
            .append_column(
                "bands", to_list_array(band_keys, np.arange(len(batch) + 1) * num_bands)
            )
            .append_column("sketch", to_binary_array(signatures.astype(np.uint8)))
        )


def hash_distinct_shingles(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with a ``shingles`` column of its distinct shingle hashes."""
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        shingles, offsets = _shingle_hashes(batch["text"], shingle_size)
        shingle_sets = [
            np.unique(doc_shingles)
            for doc_shingles in np.split(shingles.view(np.int64), offsets[1:-1])
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets)
        )


def _sketch_steps(tile: pa.Table) -> np.ndarray:
    """Return the tile's MinHash bytes as an array indexed by (pruning step, document, value)."""
    data, _ = raw_bytes(tile["sketch"].combine_chunks())
    return np.ascontiguousarray(
        data.reshape(len(tile), -1, PRUNING_STEP_SIZE).swapaxes(0, 1)
    )


def prune_candidates(
    steps: np.ndarray, row: int, candidates: np.ndarray, min_matches: Sequence[int]
) -> np.ndarray:
    """Return the ``candidates`` whose cumulative MinHash matches with ``row`` meet ``min_matches`` at every step."""
    matches = np.zeros(len(candidates), np.int32)
    for values, min_count in zip(steps, min_matches):
        if not len(candidates):
            break
        matches += np.bitwise_count(
            np.packbits(values.take(candidates, axis=0) == values[row]).view(np.uint32)
        )
        keep_mask = matches >= min_count
        candidates = candidates[keep_mask]
        matches = matches[keep_mask]
    return candidates


def connect_candidates(tile: pa.Table, min_matches: Sequence[int]) -> pa.Table:
    """Map each non-root ``node`` to the smallest in its connected component, using unpruned pairs as edges.

    Visited nodes are not considered as candidates again, so a tile of near-duplicates takes linear time.
    """
    nodes = tile["node"].to_numpy()
    steps = _sketch_steps(tile)
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for seed in np.argsort(nodes):
        frontier = [seed] if unvisited[seed] else []
        unvisited[seed] = False
        while frontier and unvisited.any():
            neighbors = prune_candidates(
                steps, frontier.pop(), np.flatnonzero(unvisited), min_matches
            )
            unvisited[neighbors], roots[neighbors] = False, nodes[seed]
            frontier.extend(neighbors)
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def probe_bucket_density(block: pa.Table, min_matches: Sequence[int]) -> pa.Table:
    """Flag a block's ``bucket`` as ``dense`` if one connected component covers over half the block after pruning."""
    _, non_root_counts = np.unique(
        connect_candidates(block, min_matches)["root"], return_counts=True
    )
    return pa.table(
        {
            "bucket": block["bucket"][:1],
            "dense": [2 * non_root_counts.max(initial=0) >= len(block)],
        }
    )


def _build_shingle_bitsets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of the shingles it shares with other texts.

    Shingle ids are derived from word codes rather than hashes, so they cannot collide.
    """
    words, columns, offsets = _shingle_words(texts, shingle_size)
    shingles = np.zeros(offsets[-1], np.int64)
    cardinality = 1
    for position, codes in enumerate(columns, start=1):
        shingles = shingles * (len(words) + 1) + codes
        cardinality = cardinality * (len(words) + 1)
        if position == shingle_size or cardinality * (len(words) + 1) >= 2**63:
            encoded = pa.array(shingles).dictionary_encode()
            shingles = encoded.indices.to_numpy().astype(np.int64)
            cardinality = len(encoded.dictionary)
    row_shingle_keys = np.sort(
        np.repeat(np.arange(len(texts)), np.diff(offsets)) * cardinality + shingles
    )
    rows, shingles = np.divmod(
        row_shingle_keys[find_run_starts(row_shingle_keys)], cardinality
    )
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    bit_positions = (np.cumsum(is_shared, dtype=np.uint64) - 1)[shingles[shared_mask]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (rows[shared_mask], bit_positions >> 6), 1 << (bit_positions & 63)
    )
    return np.bincount(rows), bitsets


def verify_candidates(
    tile: pa.Table, min_matches: Sequence[int], shingle_size: int, threshold: float
) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, within a tile's single block or between its two blocks.

    Returns each matched ``node``, the smallest node in its connected component, and its matching document count.
    """
    nodes, doc_counts, block = (
        tile[name].to_numpy() for name in ("node", "n", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    steps = _sketch_steps(tile)
    high_rows = np.flatnonzero(block == high)
    sizes, bitsets = _build_shingle_bitsets(tile["text"].combine_chunks(), shingle_size)
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for row in np.flatnonzero(block == low):
        candidates = prune_candidates(
            steps, row, high_rows[row + 1 :] if low == high else high_rows, min_matches
        )
        if not len(candidates):
            continue
        nonzero = np.flatnonzero(bitsets[row])
        overlap = np.bitwise_count(
            bitsets[candidates[:, None], nonzero] & bitsets[row, nonzero]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            overlap / (sizes[row] + sizes[candidates] - overlap) >= threshold
        ]
        link_counts[row] += doc_counts[candidates].sum()
        link_counts[candidates] += doc_counts[row]
        roots_to_merge = np.append(roots[candidates], roots[row])
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )
