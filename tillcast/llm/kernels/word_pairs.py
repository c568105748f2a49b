"""Match phrases and word bigrams in text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.kernels.arrays import (
    to_binary_array,
    find_run_starts,
    to_list_array,
    raw_bytes,
    slice_batches,
    split_words,
)

SLICE_BYTES = 2 << 20

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces. All other bytes are unchanged.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def tokenize_words(text: str) -> tuple[str, ...]:
    """Split a text into normalised words."""
    return tuple(
        word.decode()
        for word in text.encode().translate(WORD_TRANSLATION_TABLE).split()
    )


def _find_known_words(texts: pa.Array, vocab: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return the word count of each text, and the row, position and vocabulary id of every word found in ``vocab``."""
    data, offsets = raw_bytes(texts)
    normalised = to_binary_array(
        np.frombuffer(data.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8),
        offsets,
    )
    words, codes, offsets = split_words(normalised.view(pa.string()))
    word_ids = (
        pc.index_in(words, pa.array(vocab, pa.string())).fill_null(-1).to_numpy()[codes]
    )
    match_indices = np.flatnonzero(word_ids >= 0)
    rows = np.searchsorted(offsets, match_indices, side="right") - 1
    return (
        np.diff(offsets),
        rows,
        match_indices - offsets[rows],
        word_ids[match_indices].astype(np.int64),
    )


def _group_structs_by_row(
    rows: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per row. ``rows`` holds each struct's row index and must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(structs, np.searchsorted(rows, np.arange(num_rows + 1)))


def scan_phrases_and_pairs(
    batches: Iterable[pa.RecordBatch],
    phrases: Sequence[tuple[str, ...]],
    bigrams: Sequence[tuple[str, str]],
    stride: int,
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_words``, phrase matches (``places``) and the ``blocks`` containing any of ``bigrams``.

    A block starts every ``stride`` words and lists the distinct matching bigrams that start within
    its ``2 * stride`` words.
    """
    vocab = sorted({word for words in [*phrases, *bigrams] for word in words})
    word_to_id = {word: word_id for word_id, word in enumerate(vocab)}
    bigram_keys = pa.array(
        [
            word_to_id[first] * len(vocab) + word_to_id[second]
            for first, second in bigrams
        ],
        pa.int64(),
    )
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        n_words, rows, positions, word_ids = _find_known_words(batch["text"], vocab)
        has_next = np.append((np.diff(positions) == 1) & (np.diff(rows) == 0), False)

        is_phrase_start = np.zeros((len(word_ids), len(phrases)), bool)
        for phrase_id, phrase in enumerate(phrases):
            ends = np.flatnonzero(word_ids == word_to_id[phrase[0]])
            for word in phrase[1:]:
                ends = ends[has_next[ends]] + 1
                ends = ends[word_ids[ends] == word_to_id[word]]
            is_phrase_start[ends - len(phrase) + 1, phrase_id] = True
        starts, phrase_ids = np.nonzero(is_phrase_start)
        phrase_matches = _group_structs_by_row(
            rows[starts],
            len(batch),
            start=positions[starts],
            phrase=phrase_ids.astype(np.int32),
        )

        starts = np.flatnonzero(has_next)
        tokens = (
            pc.index_in(
                word_ids[starts] * len(vocab) + word_ids[starts + 1], bigram_keys
            )
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.stack(
            (rows[starts], positions[starts] // stride * stride, tokens), axis=1
        )[tokens >= 0]
        block_rows, block_starts, tokens = np.unique(
            np.concatenate((hits, hits[hits[:, 1] > 0] - [0, stride, 0])), axis=0
        ).T
        run_starts = find_run_starts(block_rows, block_starts)
        token_sets = to_list_array(
            tokens.astype(np.int32), np.append(run_starts, len(tokens))
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(n_words))
            .append_column("places", phrase_matches)
            .append_column(
                "blocks",
                _group_structs_by_row(
                    block_rows[run_starts],
                    len(batch),
                    first_word=block_starts[run_starts],
                    tokens=token_sets,
                ),
            )
        )
