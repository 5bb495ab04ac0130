"""Tests for substring deduplication and the FM-index against brute-force implementations."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvane.llm.fm_index import FMIndex
from newsvane.llm.substrings import SubstringSettings, remove_repeats
from tests.llm import corpora
from tests.support import collect_tuples


def _brute_force_dedup(rows, window_size):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, corpora.split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window_size + 1):
            min_rank_by_window.setdefault(
                " ".join(words[start : start + window_size]), rank
            )
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs, strict=True):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if min_rank_by_window[" ".join(words[start : start + window_size])] < rank:
                removed_positions.update(range(start, start + window_size))
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


def _build_corpus():
    rng = Random(2)
    passages = [corpora.generate_words(rng, n) for n in (20, 49, 50, 51, 130)]
    original = corpora.generate_words(rng, 600)
    long_doc = corpora.generate_words(rng, 40_000)
    word_lists = [
        corpora.apply_random_edits(rng, original, rng.randint(0, 12)) for _ in range(20)
    ]
    for _ in range(120):
        prefix, suffix = (
            corpora.generate_words(rng, rng.choice([0, 1, 30, 70])) for _ in range(2)
        )
        word_lists.append(prefix + rng.choice(passages) + suffix)
    word_lists += [["la"] * n for n in (49, 50, 400, 700)] + [
        ["a", "b"] * 90,
        ["b", "a"] * 60,
    ]
    word_lists += [
        long_doc,
        long_doc[5000:5060],
        corpora.generate_words(rng, 60) * 3,
        list(map(str.upper, original)),
    ]
    rng.shuffle(word_lists)
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t "]).join(words))
        for doc_id, words in enumerate(word_lists)
    ]
    duplicate_row = (500, " ".join(corpora.generate_words(rng, 80)))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (500, duplicate_row[1] + " more"),
        (None, duplicate_row[1]),
        *corpora.EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        SubstringSettings(),
        SubstringSettings(20, anchor_words=3, shard_words=2000, max_variants=5),
    ],
    ids=["default", "split anchors"],
)
def test_substring_deduplication_matches_brute_force(spark, layout):
    rows = _build_corpus()
    deduplicated_df = remove_repeats(corpora.documents(spark, rows), layout)
    result_df = deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text")
    corpora.assert_rows_equal_unordered(
        result_df, _brute_force_dedup(rows, layout.window)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=20)),
        min_size=1,
    )
)
def test_matching_statistics_equal_longest_matches_in_earlier_documents(passages):
    ids, texts = zip(*passages, strict=True)
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1] + 1
    shard = (
        symbols,
        np.array(list(map(len, texts))),
        np.unique(ids, return_inverse=True)[1],
    )

    def get_longest_match_length(suffix, doc_id):
        earlier_text = " ".join(
            text for other_id, text in passages if other_id < doc_id
        )
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_text
        )

    expected = [
        get_longest_match_length(text[i:], doc_id)
        for doc_id, text in passages
        for i in range(len(text))
    ]
    assert FMIndex(*shard).matching_statistics(*shard).tolist() == expected


def test_empty_input(spark):
    assert collect_tuples(remove_repeats(corpora.documents(spark, []))) == []
