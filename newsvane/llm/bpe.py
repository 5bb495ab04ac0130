"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsvane.llm.batches import Columns, add_columns, decoded, list_column
from newsvane.llm.documents import text_or_empty
from newsvane.operators.relational import require_columns

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# BPE merges stay within these pre-tokens: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Cap the rank file size because its contents are shipped to every task.
MAX_RANK_FILE_BYTES = 64 << 20

# No pre-token spans a transition from non-whitespace to whitespace, or from a letter or digit to
# punctuation, and none that ends there uses lookahead. Splitting at these boundaries is safe.
_SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@\[-`{-~、。，！？])")


class Tokenizer:
    """BPE tokenizer backed by a rank file, without special tokens.

    The file is read at construction and serialized with this object, so executors do not need it.
    It defaults to ``DEFAULT_RANK_FILE`` in the ``TOKENIZER_DIR`` directory. Text is passed to
    tiktoken in chunks of about ``chunk_chars`` characters, which does not affect the token ids.
    """

    def __init__(
        self, rank_file: str | None = None, chunk_chars: int = 1 << 16
    ) -> None:
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
        self._rank_lines = path.read_bytes()
        self._chunk_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def _encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            entries = (line.split() for line in self._rank_lines.splitlines() if line)
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_SPLIT_PATTERN.search(text, start + self._chunk_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding().encode_to_numpy(chunk, disallowed_special=())
        # A very long chunk with no safe split point would overflow tiktoken's pre-tokenizer stack.
        no_split_encoding = self._encoding(r"(?s).+")
        pretokens = regex.findall(SPLIT_PATTERN, chunk)
        return np.concatenate(
            [
                no_split_encoding.encode_to_numpy(p, disallowed_special=())
                for p in pretokens
            ]
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, as little-endian unsigned 32-bit integers."""
        return np.concatenate(
            [self._encode_chunk(c) for c in self._chunks(text)], dtype="<u4"
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, which may contain incomplete UTF-8 sequences."""
        starts = range(0, len(ids), self._chunk_chars)
        chunks = (ids[start : start + self._chunk_chars].tolist() for start in starts)
        return b"".join(map(self._encoding().decode_bytes, chunks))


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, *, packed: bool = False, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; null or empty text produces no tokens.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers
    that training code can memory-map. With ``verify``, the ids are decoded immediately and the job
    fails if they do not round-trip to the original text. No shuffle is required.
    """
    require_columns(docs, "text")

    def encode_text(text: str) -> np.ndarray:
        ids = tokenizer.encode(text)
        if verify and tokenizer.decode(ids) != text.encode():
            raise ValueError("the rank file does not give a text back from its ids")
        return ids

    def encode_batch(texts: pa.Array) -> Columns:
        ids = list(map(encode_text, decoded(texts)))
        return [row.tobytes() for row in ids] if packed else list_column(ids), list(
            map(len, ids)
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return add_columns(docs, text_or_empty().cast("binary"), encode_batch, schema)


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode array or packed ``token_ids`` from ``encode_texts`` into a binary ``decoded`` column.

    Null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    require_columns(df, "token_ids")

    def extract_ids(value: pa.Scalar) -> np.ndarray:
        if value.is_valid and isinstance(value, pa.ListScalar):
            return value.values.drop_null().to_numpy()
        return np.frombuffer(value.as_py() or b"", "<u4")

    def decode_batch(values: pa.Array) -> Columns:
        return [[tokenizer.decode(extract_ids(value)) for value in values]]

    return add_columns(df, col("token_ids"), decode_batch, "decoded binary")
