"""Tokenization and token counting that match the ``tokenizers`` library exactly, at a fraction of the cost."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from tillcast.llm import corpus
from tillcast.llm.kernels import bpe

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Normaliser and pre-tokenizer settings of a tokenizer that ignores case and whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    spare_code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(spare_code_points))
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    is_bpe = model["type"] == "BPE" and not any(
        map(model.get, ["dropout", "continuing_subword_prefix"])
    )
    has_nonliteral_tokens = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    has_nonliteral_tokens |= bool(config["normalizer"]) and any(
        token["normalized"] for token in config["added_tokens"]
    )
    if (
        not is_bpe
        or has_nonliteral_tokens
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE whose added tokens are matched literally."
        )


def _supports_word_level_encoding(config: dict) -> bool:
    """Return whether words can be encoded independently, with plain words bypassing the tokenizer's normaliser."""
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and config["pre_tokenizer"].get("pretokenizers") == WORD_SPLITTERS
        and all(
            "<" in token["content"] and len(token["content"].split()) == 1
            for token in config["added_tokens"]
        )
    )


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load a byte-level BPE tokenizer file and determine which vocabulary entries encode to a single token.

    Being in the vocabulary is not enough, since the merges may split a string differently. Each entry
    is therefore encoded on its own, and counts as a whole token only if the result is exactly its own
    id. The path defaults to ``word_bpe_49k.json`` in the directory given by ``$TOKENIZER_DIR``.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    config = json.loads(tokenizer.to_str())
    _validate_tokenizer_config(config)
    model = tokenizer.model
    vocab = config["model"]["vocab"]
    merges = config["model"]["merges"]
    suffix = config["model"]["end_of_word_suffix"] or ""
    characters = _bytes_to_unicode()
    alphabet = {ord(character): byte for byte, character in enumerate(characters)}
    whole_tokens = {
        entry.removesuffix(suffix).translate(alphabet).encode("latin-1"): token_id
        for entry, token_id in vocab.items()
        if [token.id for token in model.tokenize(entry.removesuffix(suffix))]
        == [token_id]
    }
    whole_tokens |= {
        bpe.SPECIAL_TOKEN_MARKER + token["content"].encode(): token["id"]
        for token in config["added_tokens"]
    }
    return bpe.Vocabulary(
        whole=pa.array(list(whole_tokens), pa.binary()),
        whole_ids=np.array(list(whole_tokens.values()), np.int32),
        byte_ids=np.array(
            [
                [vocab[character + end] for character in characters]
                for end in ("", suffix)
            ],
            np.int32,
        ),
        pairs=pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        ),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        specials=sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        ),
        alphabet=alphabet,
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
        word_pattern=WORD_PATTERN if _supports_word_level_encoding(config) else None,
    )


def _broadcast_vocabulary(docs: DataFrame, path: str | None) -> Broadcast:
    """Broadcast the vocabulary (a few megabytes) so executors do not need access to the tokenizer file."""
    return docs.sparkSession.sparkContext.broadcast(tuple(load_vocabulary(path)))


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Count each document's tokens, applying BPE merges only to pre-tokens that are not already whole tokens.

    Returns one row per input row, without a shuffle: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    No tokens are added or truncated. A special token in the text counts as one token. Null and
    empty texts have zero tokens.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, tokenizer)
    texts = docs.select(
        corpus.doc_id(),
        octet_length(corpus.text()).cast("long").alias("n_bytes"),
        corpus.text(),
    )
    return texts.mapInArrow(
        lambda batches: bpe.count_tokens(
            batches, bpe.Vocabulary(*broadcast_vocab.value)
        ),
        "doc_id long, n_bytes long, n_tokens long",
    )


def tokenize_and_chunk(
    docs: DataFrame, length: int = 4096, eos_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks only if it exceeds ``length`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields
    only ``eos_id``, and duplicate rows yield duplicate chunks.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    broadcast_vocab = _broadcast_vocabulary(docs, tokenizer)
    return docs.select(corpus.doc_id(), corpus.text()).mapInArrow(
        lambda batches: bpe.encode_and_chunk(
            batches, bpe.Vocabulary(*broadcast_vocab.value), length, eos_id
        ),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
