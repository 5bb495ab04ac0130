"""Tests for distributed language-model scoring against reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from newsvane.llm import key_tables
from newsvane.llm.documents import join_results
from newsvane.llm.ppm import score_documents
from newsvane.llm.unigrams import compute_unigram_scores
from tests.llm import corpora
from tests.support import assert_same_rows, collect_tuples


def _build_corpus():
    rng = Random(4)
    texts = [
        " ".join(corpora.generate_words(rng, rng.randint(1, 150))).title()
        for _ in range(60)
    ]
    return [
        *enumerate(texts),
        (61, "kalo mine " * 250_000),
        (63, "zzq ☃"),
        *corpora.EDGE_CASE_ROWS,
    ]


def _is_training_doc(doc_id):
    return doc_id is not None and doc_id % 3 != 0


def _count_ngrams(text, order):
    padded = b"\xff" * order + corpora.ascii_lower(text).encode() + b"\xff"
    return Counter(
        padded[start : start + order + 1] for start in range(len(padded) - order)
    )


def _reference_ppm_scores(rows, order):
    counts_by_context = defaultdict(Counter)
    for ngram, n in sum(
        (_count_ngrams(t, order) for i, t in rows if _is_training_doc(i)), Counter()
    ).items():
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += n

    @cache
    def compute_probability(ngram):
        escape_probability, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in counts_by_context[ngram[start:-1]].items()
                if b not in excluded
            }
            if ngram[-1] in counts:
                return (
                    escape_probability
                    * counts[ngram[-1]]
                    / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_probability *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return escape_probability / (256 - len(excluded))

    assert sum(
        compute_probability(b"kalo m"[:order] + bytes([b])) for b in range(256)
    ) == pytest.approx(1)
    for doc_id, text in rows:
        yield doc_id, sum(
            n * math.log10(compute_probability(ngram))
            for ngram, n in _count_ngrams(text, order).items()
        )


@pytest.mark.parametrize(
    ("order", "n_common"), [(4, key_tables.MAX_COMMON_KEYS), (6, 20)]
)
def test_ppm_scores_match_reference_model(spark, monkeypatch, order, n_common):
    monkeypatch.setattr(key_tables, "MAX_COMMON_KEYS", n_common)
    rows = _build_corpus()
    scored_df = score_documents(
        corpora.documents(spark, rows), col("doc_id") % 3 != 0, order
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"), _reference_ppm_scores(rows, order)
    )


def test_unigram_scores_are_exact_when_most_lookups_use_join(spark, monkeypatch):
    monkeypatch.setattr(key_tables, "MAX_COMMON_KEYS", 10)
    rows = _build_corpus()
    tokenized_docs = [
        (doc_id, [*corpora.split_on_whitespace(corpora.ascii_lower(text)), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if _is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()

    def compute_expected(tokens):
        score = math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    docs_df = corpora.documents(spark, rows)
    scored_df = join_results(
        docs_df, compute_unigram_scores(docs_df, col("doc_id") % 3 != 0)
    )
    result_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *compute_expected(tokens)) for doc_id, tokens in tokenized_docs],
    )


def test_empty_training_set_or_input(spark):
    docs_df = corpora.documents(spark, [(1, "abc")])
    assert_same_rows(
        score_documents(docs_df, lit(False)).select("bits_per_byte"), [(8.0,)]
    )
    assert collect_tuples(score_documents(docs_df.limit(0), lit(True))) == []
    assert collect_tuples(compute_unigram_scores(docs_df.limit(0), lit(True))) == []
