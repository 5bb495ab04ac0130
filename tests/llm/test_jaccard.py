"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvane.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from newsvane.llm.prefixes import PrefixScheme
from tests.llm import corpora
from tests.support import collect_tuples


def _get_shingles(text):
    words = corpora.split_on_whitespace(corpora.ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _brute_force_clusters(rows):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [_get_shingles(text) for _, text in rows]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            corpora.compute_component_ids(ids, edges),
            strict=True,
        )
    )


def _build_corpus():
    rng, word_lists = Random(1), []
    for n_words, n_copies in [(90, 150), (60, 20), (400, 6), (12, 6), (7, 4)]:
        original = corpora.generate_words(rng, n_words)
        word_lists += [
            corpora.apply_random_edits(rng, original, rng.randint(0, 6))
            for _ in range(n_copies)
        ]
    boilerplate, revision = corpora.generate_words(rng, 60), corpora.generate_words(
        rng, 80
    )
    word_lists += [
        boilerplate + corpora.generate_words(rng, rng.randint(5, 40)) for _ in range(40)
    ]
    word_lists += [
        revision := corpora.apply_random_edits(rng, revision, 2) for _ in range(30)
    ]
    short_doc = corpora.generate_words(rng, 8)
    long_doc = corpora.generate_words(rng, 250_000)
    word_lists += [
        short_doc,
        short_doc[:7],
        short_doc[:5],
        long_doc,
        long_doc[1000:],
        ["WORD"],
        ["two", "Words"],
    ]
    rng.shuffle(word_lists)
    return [
        *enumerate(map(" ".join, word_lists)),
        *corpora.EDGE_CASE_ROWS,
        (None, "two words"),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"combination": 3, "frequent_from": 2, "block_size": 16, "block_shingles": 500},
    ],
    ids=["default", "small blocks"],
)
def test_clusters_match_brute_force(spark, layout):
    rows = _build_corpus()
    grouped_df = group_near_duplicates(
        corpora.documents(spark, rows), JaccardSettings(**layout)
    )
    result_df = grouped_df.select("doc_id", "n_shingles", "component_id")
    corpora.assert_rows_equal_unordered(result_df, _brute_force_clusters(rows))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.sampled_from(["1/2", "3/4", "9/10", "1"]),
    st.integers(2, 3),
    st.integers(0, 10),
)
def test_similar_sets_share_signature_after_size_filtering(
    seed, n_shared, ratio, k, frequent_from
):
    rng = np.random.default_rng(seed)
    threshold = Fraction(ratio)
    tokens = np.sort(rng.integers(-(2**63), 2**63, int(n_shared / threshold)))
    scheme = PrefixScheme(
        threshold, k, frequent_from, tokens, rng.integers(0, 10, len(tokens))
    )
    membership = rng.choice([1, 2], len(tokens), p=rng.dirichlet([0.3, 0.3]))
    membership[rng.permutation(len(tokens))[:n_shared]] = 0
    left = tokens[membership != 1]
    right = tokens[membership != 2]

    def get_candidate_signatures(query_tokens, other_tokens):
        signatures, max_match_sizes, _ = scheme.signatures(query_tokens)
        return set(signatures[max_match_sizes >= len(other_tokens)])

    assert get_candidate_signatures(left, right) & get_candidate_signatures(right, left)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (7, "a b c d e f g h"),
        (3, "A b c d e f g"),
        (3, "a b c d e f g"),
        *corpora.EDGE_CASE_ROWS,
    ]
    docs_df = corpora.documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [3, *(doc_id for doc_id, _ in set(corpora.EDGE_CASE_ROWS))]
    corpora.assert_rows_equal_unordered(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "id") for doc_id in expected_ids],
    )


def test_empty_input(spark):
    assert collect_tuples(group_near_duplicates(corpora.documents(spark, []))) == []
