"""Score documents by their code length under prediction by partial matching (PPM).

The model is a trie of byte contexts, with escape method C and symbol exclusion: Moffat,
"Implementing the PPM Data Compression Scheme" (1990). It is trained on the corpus and then
frozen, so the cost of a byte depends only on the preceding ``order`` bytes. This allows three
distributed steps: count all byte n-grams, score each distinct n-gram by traversing the trie, and
sum the scores per document. The trie is never pruned or collected on one node. Its root and first
level (at most 65,536 counts) are sent to every task, and each subtree below them to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from newsvane.llm.batches import CHUNK_BYTES, Columns, map_groups
from newsvane.llm.documents import KEY_COLUMNS, join_results
from newsvane.llm.key_tables import count_keys, sum_by_key, sum_weights
from newsvane.llm.words import look_up
from newsvane.session import shuffle_partitions
from newsvane.storage.scratch import materialize

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks its end.
BOUNDARY = b"\xff"
# Each n-gram is packed into one integer, with the predicted byte least significant.
MAX_ORDER = 6
_SUBTREE_GROUPS_PER_PARTITION = 8


def _extract_byte_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pack each byte and end-of-text marker into an n-gram with the preceding ``order`` bytes."""
    padded = b"".join(BOUNDARY * order + text.lower() + BOUNDARY for text in texts)
    symbols = np.frombuffer(padded, np.uint8)
    lengths = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(lengths + order) - order
    cross_text_idx = (ends[:, None] + np.arange(order)).ravel()
    for start in range(0, ends[-1], 2 * CHUNK_BYTES):
        stop = min(start + 2 * CHUNK_BYTES, ends[-1])
        ngrams = symbols[start:stop].astype(np.int64)
        for offset in range(1, order + 1):
            ngrams <<= 8
            ngrams |= symbols[start + offset : stop + offset]
        skip_idx = (
            cross_text_idx[(cross_text_idx >= start) & (cross_text_idx < stop)] - start
        )
        yield np.delete(ngrams, skip_idx), ends.clip(start, stop) - (
            ends - lengths
        ).clip(start, stop)


def _truncate_context(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each n-gram's context to ``depth`` bytes."""
    return ngrams & ((1 << 8 * (depth + 1)) - 1)


@dataclass(frozen=True)
class _TrieLevel:
    """Trie nodes at one depth: counts per (context, byte) pair and aggregates per context.

    ``kinds`` is the number of distinct bytes following a context. ``in_parent`` is their total
    count in the parent context (one byte shorter), where an escape excludes exactly those bytes.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    in_parent: np.ndarray


def _extend_trie(
    trie: list[_TrieLevel], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[_TrieLevel]:
    """Extend a trie to depth ``order`` using counts of n-grams with that context length."""
    trie = list(trie)
    ngrams = ngrams[counts > 0]
    counts = counts[counts > 0]
    for depth in range(len(trie), order + 1):
        level_ngrams, level_counts = sum_by_key(
            _truncate_context(ngrams, depth), counts
        )
        contexts, starts, n_distinct = np.unique(
            level_ngrams >> 8, return_index=True, return_counts=True
        )
        parent_counts = np.ones_like(level_counts)
        if trie:
            parent_counts = look_up(
                trie[-1].grams,
                trie[-1].counts,
                _truncate_context(level_ngrams, depth - 1),
                0,
            )
        totals = np.add.reduceat(level_counts, starts)
        in_parent = np.add.reduceat(parent_counts, starts)
        trie.append(
            _TrieLevel(
                level_ngrams, level_counts, contexts, totals, n_distinct, in_parent
            )
        )
    return trie


def _compute_log_probs(trie: list[_TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte, backing off to shorter contexts."""
    probs = np.ones(len(ngrams))
    uncoded = np.ones(len(ngrams), bool)
    excluded_total = excluded_distinct = np.zeros(len(ngrams), np.int64)
    for depth, level in reversed(list(enumerate(trie))):
        suffixes = _truncate_context(ngrams, depth)
        count = look_up(level.grams, level.counts, suffixes, 0)
        total, n_distinct, in_parent = (
            look_up(level.contexts, values, suffixes >> 8, 0)
            for values in (level.totals, level.kinds, level.in_parent)
        )
        escapes = n_distinct - excluded_distinct
        active = uncoded & (escapes > 0)
        numerators = np.where(count > 0, count, escapes)
        probs[active] *= numerators[active] / (total - excluded_total + escapes)[active]
        uncoded &= count == 0
        excluded_total = in_parent
        excluded_distinct = n_distinct
    probs[uncoded] /= 256 - excluded_distinct[uncoded]
    return np.log10(probs)


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Return ``(key, uses, score)`` for every n-gram, including those unseen in training."""
    bigrams = (
        counts.groupBy(expr("key & 65535 AS pair")).agg(F.sum("n").alias("n")).toArrow()
    )
    top_levels = _extend_trie(
        [], bigrams["pair"].to_numpy(), bigrams["n"].to_numpy(), 1
    )

    def score_subtrees(subtrees: pa.RecordBatch) -> Columns:
        ngrams = subtrees["key"].to_numpy()
        trie = _extend_trie(top_levels, ngrams, subtrees["n"].to_numpy(), order)
        return ngrams, subtrees["uses"], _compute_log_probs(trie, ngrams)

    n_groups = _SUBTREE_GROUPS_PER_PARTITION * shuffle_partitions(counts.sparkSession)
    grouped = counts.selectExpr(
        "*", f"pmod(xxhash64((key >> 8) & 65535), {n_groups}) AS subtrees"
    )
    return map_groups(
        grouped, "subtrees", score_subtrees, "key long, uses long, score double"
    )


def compute_code_lengths(
    docs: DataFrame, is_training: Column, order: int = 4
) -> DataFrame:
    """Return the scores that ``score_documents`` adds, with one row per ``KEY_COLUMNS`` value."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    extract_ngrams = partial(_extract_byte_ngrams, order=order)
    counts = materialize(count_keys(docs, extract_ngrams, is_training))
    doc_scores = sum_weights(
        docs, extract_ngrams, materialize(_score_ngrams(counts, order))
    )
    bits_per_byte = -math.log2(10) * col("score") / col("n_keys")
    return doc_scores.select(
        *KEY_COLUMNS, "score", bits_per_byte.alias("bits_per_byte")
    )


def score_documents(docs: DataFrame, is_training: Column, order: int = 4) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and add ``score`` and ``bits_per_byte``.

    ``score`` is the log10 probability of the text's ASCII-lowercased UTF-8 bytes and end-of-text
    marker; an empty text has only the marker. Duplicate rows each count towards training.
    With no training rows, every byte costs eight bits. A subtree has at most
    ``256 ** (order - 1)`` leaves regardless of corpus size.
    """
    return join_results(docs, compute_code_lengths(docs, is_training, order))
