"""Tests for byte-level BPE: parity with unchunked tiktoken encoding, and round trips."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvane.llm.bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_texts,
)
from tests.llm import corpora
from tests.support import table, collect_tuples


@pytest.fixture(scope="module")
def plain():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def chunking():
    return Tokenizer(chunk_chars=3)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*" \n\t\x1c '.!_1²é中。😀s", "'ll", "the", "  "]), max_size=40
    )
)
def test_chunking_preserves_token_ids(plain, chunking, parts):
    text = "".join(parts)
    assert chunking.encode(text).tolist() == plain.encode_ordinary(text)


def test_long_whitespace_run_round_trips(chunking):
    text = "a" + " " * 1_100_000 + "b"
    assert chunking.decode(chunking.encode(text)) == text.encode()


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_tiktoken_and_round_trip(spark, plain, packed):
    long_text = "Many words, 12 of them.  " * 50_000
    rows = [(1, "It's <|endoftext|>\r\n"), (2, long_text), *corpora.EDGE_CASE_ROWS]
    tokenizer = Tokenizer()
    encoded_df = encode_texts(
        corpora.documents(spark, rows), tokenizer, packed=packed, verify=True
    )
    result_df = decode_tokens(encoded_df, tokenizer).select(
        "doc_id", "token_ids", "n_tokens", "decoded"
    )

    def compute_expected(text):
        token_ids = plain.encode_ordinary(text)
        stored_ids = (
            b"".join(n.to_bytes(4, "little") for n in token_ids)
            if packed
            else token_ids
        )
        return stored_ids, len(token_ids), text.encode()

    corpora.assert_rows_equal_unordered(
        result_df, [(doc_id, *compute_expected(text or "")) for doc_id, text in rows]
    )


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark, plain):
    partial_ids = plain.encode_ordinary("😀")[:1]
    tokens_df = table(spark, "token_ids array<int>", [(partial_ids,), (None,), ([],)])
    result_df = decode_tokens(tokens_df, Tokenizer()).select("decoded")
    corpora.assert_rows_equal_unordered(
        result_df, [("😀".encode()[:3],), (b"",), (b"",)]
    )


def test_encode_handles_empty_input(spark):
    assert collect_tuples(encode_texts(corpora.documents(spark, []), Tokenizer())) == []
