"""Unigram scores, used as the baseline for language model scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log10

from newsvane.llm.documents import KEY_COLUMNS
from newsvane.llm.key_tables import count_keys, sum_weights
from newsvane.llm.words import hash_words
from newsvane.storage.scratch import materialize

# End-of-text token. The byte 0xFF never occurs in UTF-8, so it cannot collide with a real word.
_END_MARKER = b" \xff"


def _tokens(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens = [hash_words(text.lower() + _END_MARKER) for text in texts]
    yield np.concatenate(tokens), np.array([len(row) for row in tokens])


def compute_unigram_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Fit a unigram model on the rows where ``is_training`` is true and score all documents.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    Returns one row per document with ``KEY_COLUMNS``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` and ``base_score``, the log10 probability with add-one smoothing
    over the training vocabulary plus one unknown token.
    """
    counts = materialize(count_keys(docs, _tokens, is_training))
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    weights = counts.select(
        "key",
        "uses",
        log10((col("n") + 1) / (total_tokens + vocab_size + 1)).alias("base_score"),
        (col("n") > 0).cast("double").alias("n_known"),
    )
    return sum_weights(docs, _tokens, weights).select(
        *KEY_COLUMNS,
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )
