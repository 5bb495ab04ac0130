"""Helpers for hashing words and n-grams to 64-bit keys and counting them within a task."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import xxhash

from newsvane.llm.batches import CHUNK_BYTES

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_SPACE = re.compile(rb"\s")


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield the words, in multiple batches if the text is long."""
    start = 0
    while boundary := _SPACE.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.end()].split()
        start = boundary.end()
    yield text[start:].split()


def hash_words(text: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return the hash of each word."""
    hashes = (map(xxhash.xxh3_64_intdigest, words) for words in iter_word_batches(text))
    return np.fromiter(chain.from_iterable(hashes), np.uint64).view(np.int64)


def translate_code_points(text: str, translate: Callable[[str], str]) -> np.ndarray:
    """Return the translated code points, calling ``translate`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    lookup = np.bincount(code_points).astype(np.int32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [
        ord(translate(chr(code))) for code in distinct_codes.tolist()
    ]
    return lookup[code_points]


def extend_hash(hashes: np.ndarray, next_items: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending its next item."""
    return hashes * _HASH_MULTIPLIER + next_items


def hash_ngrams(items: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of ``n`` consecutive items."""
    count = max(len(items) - n + 1, 0)
    hashes = items[:count].astype(np.int64)
    for offset in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += items[offset : offset + count]
    return hashes


def rebatch_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_size`` items; the last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if buffer:
        yield np.concatenate(buffer)


def look_up(
    keys: np.ndarray, values: np.ndarray, query: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each ``query`` key, or ``default`` if absent from sorted ``keys``."""
    if not len(keys):
        return np.full(len(query), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query), len(keys) - 1)
    return np.where(keys[indices] == query, values[indices], default)
