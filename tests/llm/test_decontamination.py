"""Tests for inverted-index decontamination against a brute-force sliding-window search."""

from __future__ import annotations

from random import Random

import pytest

from newsvane.llm import joins
from newsvane.llm.decontamination import (
    build_index,
    drop_contaminated,
    mark_contamination,
)
from tests.llm import corpora
from tests.support import collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def _brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = corpora.tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = corpora.tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(3)
    passages = [corpora.generate_words(rng, n) for n in (30, 30, 11, 10, 9, 3)] + [
        ["la"] * 12
    ]
    items = [
        *enumerate([*map(" ".join, passages), " ".join(passages[0][5:20]), "?!", None])
    ]
    items += [
        (13, "Éa"),
        (13, "Éa"),
        (None, "Without an ID"),
        (14, "never seen anywhere"),
    ]
    word_lists = [["la"] * n for n in (9, 10, 3000)] + [
        corpora.generate_words(rng, 100_000) + passages[1]
    ]
    for _ in range(150):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 15]) :]
        padding = [
            corpora.generate_words(rng, rng.choice([0, 58, 200])) for _ in range(2)
        ]
        excerpt = corpora.apply_random_edits(rng, excerpt or ["x"], rng.randint(0, 1))
        word_lists.append(padding[0] + excerpt + padding[1])
    texts = (rng.choice([" ", ", ", "\n-"]).join(words).title() for words in word_lists)
    rows = [
        *enumerate(texts),
        *corpora.EDGE_CASE_ROWS,
        *[(700, " ".join(passages[0]))] * 3,
    ]

    marked_df = mark_contamination(
        corpora.documents(spark, rows),
        corpora.create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, items),
    )
    result_df = marked_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    corpora.assert_rows_equal_unordered(
        result_df, _brute_force_contamination(rows, items)
    )


def test_small_shifts_count_as_near_matches_and_only_exact_matches_are_dropped(spark):
    items_df = corpora.create_df_with_conflicting_columns(
        spark, ITEMS_SCHEMA, [(1, "a b c d e f g h i j")]
    )
    texts = ["a b c d e f g h i j", "a b c d x e f g h i j", "a b d c e f g h i j"]
    docs_df = corpora.documents(
        spark, enumerate([*texts, "a b c d e x x x x x f g h i j"])
    )
    marked_df = mark_contamination(docs_df, items_df).select(
        "doc_id", "n_hit", "n_near_matches"
    )
    corpora.assert_rows_equal_unordered(
        marked_df, [(0, 10, 0), (1, 0, 1), (2, 0, 1), (3, 0, 0)]
    )
    corpora.assert_rows_equal_unordered(
        drop_contaminated(docs_df, items_df), docs_df.filter("doc_id > 0")
    )


def test_index_is_built_in_jvm_without_shuffle(spark, small_dir):
    index_df = build_index(spark.read.parquet(f"{small_dir}/documents.parquet"))
    plan = index_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_empty_inputs(spark):
    docs_df = corpora.documents(spark, [(1, "a b")])
    items_df = corpora.create_df_with_conflicting_columns(
        spark, ITEMS_SCHEMA, [(1, "a")]
    )
    assert collect_tuples(mark_contamination(docs_df.limit(0), items_df)) == []
    marked_df = mark_contamination(docs_df, items_df.limit(0))
    assert collect_tuples(marked_df.select("n_words", "item_ids", "contaminated")) == [
        (2, [], False)
    ]
