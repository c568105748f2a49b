"""Vectorized byte-pair encoding (BPE). Each distinct word in a batch slice is encoded only once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tillcast.llm.kernels.arrays import (
    to_binary_array,
    counts_to_offsets,
    raw_bytes,
    slice_batches,
    spans,
    split_words,
)

SLICE_BYTES = 6 << 20

# Pre-tokens longer than this many bytes are merged individually, since few share the same length.
LONG_PRE_TOKEN = 64

# This byte never occurs in valid UTF-8, so it can mark special tokens among the pre-tokens.
SPECIAL_TOKEN_MARKER = b"\xff"

# Words unchanged by Unicode composition and classified the same in all Unicode versions: printable ASCII
# except "<", Latin, Cyrillic, dashes and quotes, kana, common Han and Hangul syllables.
PLAIN_WORD_PATTERN = "^[!-;=-~¡-ɏЀ-ҁ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]+$"


class Vocabulary(NamedTuple):
    """The tokenizer data required by executor tasks.

    ``whole`` lists pre-tokens verified to encode to a single token, with their ids in ``whole_ids``.
    Others start as ``byte_ids`` (one row for non-final bytes and one for the final byte). ``pairs``
    packs the two ids of each merge into a long, in rank order, and ``merged_ids`` holds the results.
    ``word_pattern`` splits plain words into pre-tokens, and is set if the tokenizer ignores case and whitespace.
    """

    whole: pa.Array
    whole_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    specials: list[str]
    alphabet: dict[int, int]
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    word_pattern: str | None


def _pre_tokenize_text(text: str, vocabulary: Vocabulary) -> list[bytes]:
    """Split out special tokens, then apply the tokenizer's normalizer and pre-tokenizer to the rest."""
    parts = (
        re.split(f"({'|'.join(map(re.escape, vocabulary.specials))})", text)
        if vocabulary.specials
        else [text]
    )
    pre_tokens = []
    for position, part in enumerate(parts):
        if position % 2:
            pre_tokens.append(SPECIAL_TOKEN_MARKER + part.encode())
        elif part:
            part = (
                vocabulary.normalizer.normalize_str(part)
                if vocabulary.normalizer is not None
                else part
            )
            splits = vocabulary.pre_tokenizer.pre_tokenize_str(part)
            pre_tokens.extend(
                token.translate(vocabulary.alphabet).encode("latin-1")
                for token, _ in splits
            )
    return pre_tokens


def _pre_tokenize_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the pre-tokens of each word. Plain words are split in a single regex pass."""
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
        False
    ) & bool(vocabulary.word_pattern)
    fallback_tokens = [
        _pre_tokenize_text(word, vocabulary)
        for word in words.filter(~is_plain).to_pylist()
    ]
    fallback_tokens = pa.array(fallback_tokens, pa.list_(pa.binary()))
    if not is_plain.any():
        return fallback_tokens
    joined_text = " ".join([*words.filter(is_plain).to_numpy(False), ""]).lower()
    matches = pa.array(
        regex.findall(f" |{vocabulary.word_pattern}", joined_text), pa.binary()
    )
    is_space = pc.equal(matches, b" ").to_numpy(False)
    ends = np.flatnonzero(is_space) - np.arange(is_plain.sum())
    plain_tokens = pa.ListArray.from_arrays(
        np.append(0, ends).astype(np.int32), matches.filter(~is_space)
    )
    original_order = (
        np.where(
            is_plain, np.cumsum(is_plain), len(plain_tokens) + np.cumsum(~is_plain)
        )
        - 1
    )
    return pa.concat_arrays([plain_tokens, fallback_tokens]).take(original_order)


def _get_merge_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the merge rank of each pair, or the maximum uint32 if it has no merge rule."""
    pairs = left.astype(np.int64) << 32 | right
    return (
        vocabulary.pairs.get_indexer(pairs.ravel())
        .astype(np.uint32)
        .reshape(pairs.shape)
    )


def _initial_token_ids(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Map pre-token bytes along the last axis to their unmerged token ids."""
    return np.concatenate(
        (
            vocabulary.byte_ids[0][data[..., :-1]],
            vocabulary.byte_ids[1][data[..., -1:]],
        ),
        axis=-1,
    )


def _merge_long(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Encode one pre-token, applying each merge to all its leftmost non-overlapping occurrences at once."""
    ids = _initial_token_ids(data, vocabulary)
    ranks = _get_merge_ranks(ids[:-1], ids[1:], vocabulary)
    while len(ranks) and (best_rank := ranks.min()) < len(vocabulary.pairs):
        positions = np.flatnonzero(ranks == best_rank)
        run_starts = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        positions = positions[(positions - run_starts) % 2 == 0]
        ids[positions] = vocabulary.merged_ids[best_rank]
        ids = np.delete(ids, positions + 1)
        ranks = np.delete(ranks, positions)
        positions -= np.arange(len(positions))
        stale = np.concatenate(
            (positions[positions > 0] - 1, positions[positions < len(ranks)])
        )
        ranks[stale] = _get_merge_ranks(ids[stale], ids[stale + 1], vocabulary)
    return ids


def _merge_pre_tokens(
    pre_tokens: pa.Array, indices: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges to the pre-tokens at ``indices``, yielding row indices and an id matrix per final length.

    Pre-tokens of equal length form a matrix. Each applies its best merge and moves to the next shorter group.
    """
    data, offsets = raw_bytes(pre_tokens)
    lengths = np.diff(offsets)[indices]
    for row in indices[lengths > LONG_PRE_TOKEN]:
        yield np.array([row]), _merge_long(
            data[offsets[row] : offsets[row + 1]], vocabulary
        )[None]
    pending = []
    for width in range(lengths[lengths <= LONG_PRE_TOKEN].max(initial=0), 0, -1):
        rows = indices[lengths == width]
        ids = _initial_token_ids(
            data[offsets[rows, None] + np.arange(width)], vocabulary
        )
        # Pair the last id with the sentinel -1, which matches no merge rule.
        ranks = _get_merge_ranks(
            ids, np.pad(ids[:, 1:], ((0, 0), (0, 1)), constant_values=-1), vocabulary
        )
        rows, ids, ranks = map(np.concatenate, zip((rows, ids, ranks), *pending))
        merge_pos = ranks.argmin(axis=1) + np.arange(len(rows)) * width
        is_done = ranks.ravel()[merge_pos] >= len(vocabulary.pairs)
        yield rows[is_done], ids[is_done]
        rows = rows[~is_done]
        merge_pos = merge_pos[~is_done]
        keep_mask = np.repeat(~is_done, width)
        ids, ranks = ids.ravel(), ranks.ravel()
        ids[merge_pos + 1], keep_mask[merge_pos] = (
            vocabulary.merged_ids[ranks[merge_pos]],
            False,
        )
        left = merge_pos[merge_pos % width > 0]
        right = merge_pos[merge_pos % width < width - 2]
        ranks[left - 1] = _get_merge_ranks(ids[left - 1], ids[left + 1], vocabulary)
        ranks[right + 1] = _get_merge_ranks(ids[right + 1], ids[right + 2], vocabulary)
        pending = [
            (
                rows,
                ids[keep_mask].reshape(len(rows), width - 1),
                ranks[keep_mask].reshape(len(rows), width - 1),
            )
        ]


def _encode_pre_tokens(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets for distinct pre-tokens, looking up whole tokens and merging only the rest."""
    matches = pc.index_in(pre_tokens, vocabulary.whole).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(matches >= 0)
    groups = [(matched_rows, vocabulary.whole_ids[matches[matched_rows], None])]
    groups += _merge_pre_tokens(pre_tokens, np.flatnonzero(matches < 0), vocabulary)
    counts = np.zeros(len(pre_tokens), np.int64)
    for rows, matrix in groups:
        counts[rows] = matrix.shape[1]
    offsets = counts_to_offsets(counts)
    ids = np.empty(offsets[-1], "<u4")
    for rows, matrix in groups:
        ids[offsets[rows, None] + np.arange(matrix.shape[1])] = matrix
    return ids, offsets


def _encode_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids and offsets for the distinct words, followed by word codes and offsets for the texts.

    If the tokenizer is whitespace-sensitive, each text is treated as a single word.
    """
    rows = np.arange(len(texts) + 1)
    words, codes, text_offsets = (
        split_words(texts) if vocabulary.word_pattern else (texts, rows[:-1], rows)
    )
    pre_tokens = _pre_tokenize_words(words, vocabulary)
    encoded = pre_tokens.flatten().dictionary_encode()
    ids, offsets = _encode_pre_tokens(encoded.dictionary, vocabulary)
    indices = encoded.indices.to_numpy()
    counts = np.diff(offsets)[indices]
    return (
        ids[spans(offsets[indices], counts)],
        counts_to_offsets(counts)[pre_tokens.offsets.to_numpy()],
        codes,
        text_offsets,
    )


def count_tokens(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with its token count, ``n_tokens``."""
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        _, word_offsets, codes, text_offsets = _encode_words(batch["text"], vocabulary)
        counts = np.diff(counts_to_offsets(np.diff(word_offsets)[codes])[text_offsets])
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))


def encode_and_chunk(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    chunk_size: int,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    """Encode each ``text``, append ``eos_id``, and split the ids into chunks of ``chunk_size`` plus any remainder."""
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        word_ids, word_offsets, codes, text_offsets = _encode_words(
            batch["text"], vocabulary
        )
        counts = np.diff(word_offsets)[codes]
        offsets = counts_to_offsets(counts)[text_offsets]
        ids = np.insert(
            word_ids[spans(word_offsets[codes], counts)], offsets[1:], eos_id
        )
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // chunk_size)
        rows = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = spans(np.zeros(len(batch), np.int64), chunk_counts) * chunk_size
        lengths = np.minimum(doc_lengths[rows] - starts, chunk_size)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "ids": to_binary_array(ids, counts_to_offsets(lengths)),
            }
        )
