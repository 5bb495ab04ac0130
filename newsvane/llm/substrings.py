"""Exact substring deduplication: remove long word sequences that occur in an earlier document.

Querying every shard's index with every document would take quadratic time, so data is sharded by
content. Each window is routed by its anchor (minimizer), the minimum hash of its short n-grams.
Identical windows have the same anchor and so the same shard. Adjacent windows usually share an
anchor and are shuffled together as one passage. Passages whose anchor occurs in only one document
are filtered out, and identical passages are deduplicated, keeping the earliest. Each shard then
builds an FM-index, queries it with its passages, and reports where the matching statistics reach
the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from newsvane.llm.batches import Columns, add_columns, map_groups, map_chunks
from newsvane.llm.documents import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    text_or_empty,
)
from newsvane.llm.fm_index import FMIndex
from newsvane.llm.joins import apply_bloom_filter
from newsvane.llm.words import hash_ngrams, hash_words
from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize

_SPAN_COLUMNS = [*KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "id long, text_hash long, start int, end int"


@dataclass(frozen=True)
class SubstringSettings:
    """Minimum duplicate length in words (``window``) and sharding settings for the search.

    Only ``window`` affects the result. Anchors are n-grams of ``anchor_words``, a shard holds about
    ``shard_words``, and an anchor with more than ``max_variants`` distinct passages is split.
    """

    window: int = 50
    anchor_words: int = 16
    shard_words: int = 1 << 17
    max_variants: int = 1 << 13


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_into_passages(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Split texts at word offset ``start`` into passages with an ``anchor`` and a ``digest``.

    Each window belongs to one passage, and a passage contains at most ``window`` windows.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes_by_text = [hash_words(text) for text in batch["text"].to_pylist()]
            words, lengths = np.concatenate(hashes_by_text), np.array(
                list(map(len, hashes_by_text))
            )
            offsets = np.cumsum(lengths) - lengths
            stops = offsets + np.maximum(lengths - window + 1, 0)
            anchors = _sliding_minimum(
                hash_ngrams(words, anchor_words), window - anchor_words + 1
            )

            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            boundaries = np.unique(np.concatenate([changes, offsets, stops]))
            long_runs = np.flatnonzero(np.diff(boundaries) > window)
            extra_splits = [
                np.arange(boundaries[run], boundaries[run + 1], window)[1:]
                for run in long_runs
            ]
            boundaries = np.sort(np.concatenate([boundaries, *extra_splits]))
            rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            valid_idx = np.flatnonzero(boundaries[:-1] < stops[rows])
            rows = rows[valid_idx]
            starts = boundaries[valid_idx]
            ends = boundaries[valid_idx + 1] + window - 1

            spans = zip(starts.tolist(), ends.tolist(), strict=True)
            digests = np.array(
                [xxhash.xxh3_64_intdigest(words[a:b]) for a, b in spans], np.uint64
            )
            shifts = (batch["start"].to_numpy() - offsets)[rows]
            keys = batch.select(KEY_COLUMNS).take(rows).columns
            yield *keys, starts + shifts, ends + shifts, anchors[starts], digests.view(
                np.int64
            )

    rows = texts.select(*KEY_COLUMNS, "start", "text")
    return materialize(
        map_chunks(rows, split_batches, f"{_SPAN_SCHEMA}, anchor long, digest long")
    )


def _join_duplicate_stats(
    passages: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Add ``first_id`` and ``n_passages`` for each ``key`` shared by more than one document id."""
    agg_exprs = "min(id) AS first_id", "max(id) AS last_id", "count(*) AS n_passages"
    duplicate_keys = (
        passages.groupBy(key).agg(*map(expr, agg_exprs)).where("first_id < last_id")
    )
    return join_salted(passages, duplicate_keys.drop("last_id"), key, how)


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each passage's ``text``, using a Bloom filter to shuffle only candidate documents."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            passage_texts = []
            for text, spans in zip(
                batch["text"], batch["spans"].to_pylist(), strict=True
            ):
                words = text.as_py().split()
                passage_texts += [
                    b" ".join(words[span["start"] : span["end"]]) for span in spans
                ]
            rows = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
            yield *batch.select(KEY_COLUMNS).take(rows).columns, *batch[
                "spans"
            ].flatten().flatten(), passage_texts

    spans_by_doc = passages.groupBy(*KEY_COLUMNS).agg(
        expr("collect_set(struct(start, end, shard)) AS spans")
    )
    matched_docs = (
        apply_bloom_filter(texts, passages, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .join(spans_by_doc, KEY_COLUMNS)
    )
    return map_chunks(
        matched_docs, extract_passages, f"{_SPAN_SCHEMA}, shard long, text binary"
    )


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    """Find maximal spans of at least ``window`` words that match an earlier passage in a shard."""

    def search_shard(shard: pa.RecordBatch) -> Columns:
        symbols = pd.factorize(hash_words(b" ".join(shard["text"].to_pylist())))[0] + 1
        starts = shard["start"].to_numpy().astype(np.int64)
        lengths = shard["end"].to_numpy() - starts
        doc_ranks = np.unique(shard["id"].to_numpy(), return_inverse=True)[1]
        match_lengths = FMIndex(symbols, lengths, doc_ranks).matching_statistics(
            symbols, lengths, doc_ranks
        )
        positions = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        offsets = np.cumsum(lengths) - lengths
        rows = np.searchsorted(offsets, positions, side="right") - 1
        match_starts = starts[rows] + positions - offsets[rows]
        return (
            *shard.select(KEY_COLUMNS).take(rows).columns,
            match_starts,
            match_starts + match_lengths[positions],
        )

    return map_groups(passages, "shard", search_shard, _SPAN_SCHEMA)


def find_repeated_spans(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Find word spans ``(id, text_hash, start, end)`` that also occur under a smaller id.

    Spans may overlap. A skewed anchor with too many passages for one shard (e.g. boilerplate) is
    split by re-anchoring each window on all of its words, so only identical windows share a key.
    """
    texts = select_keyed_texts(docs)
    window = settings.window
    passages = _split_into_passages(
        texts.withColumn("start", lit(0)), window, min(settings.anchor_words, window)
    )
    candidates = materialize(
        _join_duplicate_stats(passages, "anchor").select(*passages.columns)
    )
    is_copy_expr = "coalesce(id > first_id, false) AS is_copy"
    flagged = _join_duplicate_stats(candidates, "digest", "left")
    flagged = materialize(flagged.selectExpr(*_SPAN_COLUMNS, "anchor", is_copy_expr))
    variants = materialize(
        _join_duplicate_stats(flagged.where("NOT is_copy"), "anchor")
    )

    n_words = variants.selectExpr("coalesce(sum(end - start), 0)").first()[0]
    shard = pmod(xxhash64("anchor"), lit(n_words // settings.shard_words + 1))
    fits_in_shard = col("n_passages") <= settings.max_variants
    sharded = materialize(
        _with_passage_text(
            variants.withColumn("shard", when(fits_in_shard, shard)), texts
        )
    )
    single_windows = _join_duplicate_stats(
        _split_into_passages(sharded.where("shard IS NULL"), window, window), "anchor"
    )
    return (
        _search_shards(sharded.where("shard IS NOT NULL"), window)
        .union(flagged.where("is_copy").select(*_SPAN_COLUMNS))
        .union(single_windows.where("id > first_id").select(*_SPAN_COLUMNS))
    )


def _remove_spans(rows: pa.StructArray) -> Columns:
    results = []
    for text, spans in zip(
        *(column.to_pylist() for column in rows.flatten()), strict=True
    ):
        words = text.split()
        kept_words = []
        merged_spans = []
        offset = 0
        for span in spans or ():
            if merged_spans and span["start"] <= offset:
                merged_spans[-1]["end"] = max(offset, span["end"])
            else:
                kept_words += words[offset : span["start"]]
                merged_spans.append(span)
            offset = merged_spans[-1]["end"]
        kept_words += words[offset:]
        results.append(
            (
                len(words),
                len(words) - len(kept_words),
                merged_spans,
                b" ".join(kept_words),
            )
        )
    return list(zip(*results, strict=True))


def remove_repeats(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Add the ``n_words``, ``n_removed``, ``removed`` (word spans) and ``kept_text`` columns.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a window that also occurs in a row with a smaller ``doc_id``, so duplicates within a
    document or across rows with the same id are kept. Null ids sort last. The remaining words are
    joined with single spaces. Spans are 0-based word offsets with an exclusive end.
    """
    removed_spans = expr("sort_array(collect_set(struct(start, end))) AS removed")
    docs_with_spans = join_results(
        docs,
        materialize(
            find_repeated_spans(docs, settings).groupBy(*KEY_COLUMNS).agg(removed_spans)
        ),
    )
    spans_type = "array<struct<start: int, end: int>>"
    schema = f"n_words long, n_removed long, removed {spans_type}, kept_text binary"
    input_col = struct(text_or_empty().cast("binary"), "removed")
    deduplicated = add_columns(docs_with_spans, input_col, _remove_spans, schema)
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))
