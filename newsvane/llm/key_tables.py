"""Count key frequencies across a corpus and sum per-key weights for each document.

Keys are 64-bit integers that represent words or byte sequences. Key tables grow with the corpus
and stay distributed; only a bounded number of the most frequent entries is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from newsvane.llm.batches import Columns, map_chunks
from newsvane.llm.documents import KEY_COLUMNS, select_keyed_texts, text_or_empty
from newsvane.llm.joins import find_frequency_cutoff
from newsvane.storage.scratch import materialize

MAX_COMMON_KEYS = 1 << 20
# A task flushes its partial counts once a buffer exceeds this many entries.
_MAX_BUFFERED_COUNTS = 1 << 20

# Maps texts to blocks of (keys in text order, number of keys per text).
KeyExtractor = Callable[[list[bytes]], Iterable[tuple[np.ndarray, np.ndarray]]]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of ``values`` for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count occurrences of each ``key`` in training documents (``n``) and overall (``uses``)."""

    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]], training: bool
    ) -> Columns:
        keys, totals = sum_by_key(*map(np.concatenate, zip(*buffer, strict=True)))
        return keys, totals * training, totals

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffers: dict[bool, list] = {}
        for batch in batches:
            texts = batch["text"].to_pylist()
            training_flags = np.array(batch["training"])
            for training in set(training_flags.tolist()):
                for keys, _ in extract_keys(
                    list(compress(texts, training_flags == training))
                ):
                    buffers.setdefault(training, []).append(
                        np.unique(keys, return_counts=True)
                    )
                    if (
                        sum(len(unique_keys) for unique_keys, _ in buffers[training])
                        > _MAX_BUFFERED_COUNTS
                    ):
                        yield merge_counts(buffers.pop(training), training)
        yield from (
            merge_counts(counts, training) for training, counts in buffers.items()
        )

    flagged_docs = docs.select(
        text_or_empty().alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    counts = map_chunks(flagged_docs, count_partition, "key long, n long, uses long")
    return counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def sum_weights(
    docs: DataFrame, extract_keys: KeyExtractor, weights: DataFrame
) -> DataFrame:
    """Return ``n_keys`` and the sum of each weight column per document (``KEY_COLUMNS``).

    ``weights`` is a materialized table of ``key``, ``uses`` and any weight columns, with a row for
    every key in ``docs``. The most frequent keys are aggregated map-side. Only the remaining keys
    are joined, so the join has no hot keys.
    """
    weight_cols = [name for name in weights.columns if name not in ("key", "uses")]
    is_common = col("uses") >= find_frequency_cutoff(weights, "uses", MAX_COMMON_KEYS)
    common_table = weights.where(is_common).drop("uses").toArrow()
    common_keys = pd.Index(common_table["key"].to_numpy())
    # get_indexer returns -1 for a missing key, which selects the appended zero weight.
    common_weights = [
        np.append(common_table[name].to_numpy(), 0.0) for name in weight_cols
    ]

    def sum_common_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            n_docs, rare_chunks = len(batch), []
            sums, (n_keys, n_rare) = np.zeros((len(weight_cols), n_docs)), np.zeros(
                (2, n_docs), np.int64
            )
            for keys, lengths in extract_keys(batch["text"].to_pylist()):
                key_idx, doc_idx = common_keys.get_indexer(keys), np.repeat(
                    np.arange(n_docs), lengths
                )
                sums += [
                    np.bincount(doc_idx, values[key_idx], n_docs)
                    for values in common_weights
                ]
                rare_idx = np.flatnonzero(key_idx < 0)
                rare_chunks.append(keys[rare_idx])
                n_rare += np.bincount(doc_idx[rare_idx], minlength=n_docs)
                n_keys += lengths
            rare_keys = pa.LargeListArray.from_arrays(
                np.cumsum([0, *n_rare]), np.concatenate(rare_chunks)
            )
            yield batch["id"], batch["text_hash"], n_keys, rare_keys, *sums

    schema = "id long, text_hash long, n_keys long, rest array<long>"
    schema += "".join(f", {name} double" for name in weight_cols)
    partial_sums = materialize(
        map_chunks(select_keyed_texts(docs), sum_common_weights, schema).dropDuplicates(
            KEY_COLUMNS
        )
    )
    rare_df = partial_sums.select(*KEY_COLUMNS, explode("rest").alias("key"))
    rare_df = rare_df.join(weights.where(~is_common), "key").selectExpr(
        *KEY_COLUMNS, "0 AS n_keys", *weight_cols
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_keys", *weight_cols)]
    return (
        partial_sums.drop("rest")
        .unionByName(rare_df)
        .groupBy(*KEY_COLUMNS)
        .agg(*sum_exprs)
    )
