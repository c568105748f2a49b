"""Test token counts and token IDs against the reference ``tokenizers`` library."""

import functools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.samples import create_docs_df, edge_case_rows, random_text, count_rows
from tillcast.llm import queries
from tillcast.llm.kernels import bpe
from tillcast.llm.tokens import count_tokens, load_vocabulary

EDGE_CASE_TEXTS = [
    "it's WE'LL don't 'S ''s x'sy",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| <|endoftext|≯",
    "ΟΔΟΣ İ ǅ ẞ é ́a Å 가 ≮",
    "a b c\u0085d\x1ce\x1ff​g᠎h﻿i",
    "3.14 ²½ ٣٤ Ⅻ 😀😀 \U0001f9e0\U00031350",
    "a" * 1001
    + " "
    + "!" * 300
    + " "
    + "ab" * 40
    + " "
    + random_text(1, 3000).replace(" ", ""),
]


@functools.cache
def both(name="word_bpe_49k.json"):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), load_vocabulary(path)


def encode_with_reference(texts, name="word_bpe_49k.json"):
    return [
        encoding.ids
        for encoding in both(name)[0].encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_with_kernel(texts, vocabulary):
    batches = bpe.encode_and_chunk(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})],
        vocabulary,
        2**40,
        2,
    )
    return [
        np.frombuffer(ids, "<u4")[:-1].tolist()
        for batch in batches
        for ids in batch["ids"].to_pylist()
    ]


def test_report_matches_reference(spark, chain, documents):
    counts = map(len, encode_with_reference([row["text"] for row in documents]))
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 2048)
        for row, n in zip(documents, counts)
    ]
    assert count_rows(queries.token_counts(spark, chain)) == Counter(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS))
    encoded = encode_with_reference([row[1] for row in rows])
    expected = Counter(
        (row[0], len((row[1] or "").encode()), len(ids))
        for row, ids in zip(rows, encoded)
    )
    assert count_rows(count_tokens(create_docs_df(spark, rows))) == expected
    assert count_tokens(create_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_for_edge_case_texts(name):
    texts = [*EDGE_CASE_TEXTS, "", " "]
    assert encode_with_kernel(texts, both(name)[1]) == encode_with_reference(
        texts, name
    )


def test_token_ids_match_reference_for_every_plain_character():
    plain_chars = [
        chr(code_point)
        for code_point in range(0xD800)
        if re.fullmatch(bpe.PLAIN_WORD_PATTERN, chr(code_point))
    ]
    texts = [f"a{character}{character}1{character}!" for character in plain_chars]
    assert encode_with_kernel(texts, both()[1]) == encode_with_reference(texts)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("ab'sT1 \n.é"), min_size=1, max_size=6))
def test_token_ids_match_reference_for_arbitrary_texts(texts):
    assert encode_with_kernel(texts, both()[1]) == encode_with_reference(texts)


def test_whole_word_lookup_excludes_tokens_unreachable_by_merges(tmp_path):
    # "abc" is in this custom vocabulary but unreachable: "bc" merges first, and no rule merges "a" with "bc".
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    vocabulary = load_vocabulary(str(tmp_path / "tokenizer.json"))
    assert {b"ab", b"abc"} & set(vocabulary.whole.to_pylist()) == {b"ab"}
    assert encode_with_kernel(["abc"], vocabulary) == [
        [token_to_id["a"], token_to_id["bc"]]
    ]
