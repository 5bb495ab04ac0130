"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from newsvane.llm.language import (
    LanguageSettings,
    drop_rejected,
    fit_identifier,
    identify_languages,
)
from tests.llm import corpora
from tests.support import table, collect_tuples

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ak ol im en us at",
    "cc": "дра ко ми ну со ты",
}


def _texts(seed, n_per_language):
    rng = Random(seed)
    return [
        (
            " ".join(
                corpora.generate_words(rng, rng.randint(5, 80), syllables)
            ).capitalize()
            + ".",
            lang,
        )
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [*_texts(0, 200), (None, "aa"), ("42", "dd"), ("zzz", None)]
    return fit_identifier(
        table(spark, LABELLED_SCHEMA, rows), LanguageSettings(docs_per_language=100)
    )


def test_identifies_language_of_held_out_texts(spark, identifier):
    rows = [*_texts(1, 100), ("12 " * 500_000 + "kalo mine " * 150_000, "aa")]
    result_pdf = (
        identify_languages(table(spark, LABELLED_SCHEMA, rows), identifier)
        .drop("text")
        .toPandas()
    )
    assert identifier.models.languages == list(SYLLABLES)
    assert (
        result_pdf.lang_pred == result_pdf.lang
    ).all() and not result_pdf.rejected.any()
    assert result_pdf.score.between(0.9, 1).all()


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, identifier):
    rows = [
        (1, "Which brook flows by the quay?"),
        (2, "KALO, mine: su 42 ta!"),
        *corpora.EDGE_CASE_ROWS,
    ]
    docs_df = corpora.documents(spark, rows)
    result = identify_languages(docs_df, identifier).collect()
    assert len(result) == len(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert (row.rejected, row.score > 0) == (row.doc_id != 2, row.doc_id == 2)
    corpora.assert_rows_equal_unordered(
        drop_rejected(docs_df, identifier), docs_df.where("doc_id = 2")
    )


def test_cross_entropy_matches_kneser_ney_recursion(spark):
    train_text = "   abra cadabra bard "
    eval_text = "   a barbed cab "
    ngram_counts = Counter(train_text[i : i + 4] for i in range(len(train_text) - 3))

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        higher_order_ngrams = {other[-len(ngram) - 1 :] for other in ngram_counts}
        counts = (
            ngram_counts
            if len(ngram) == 4
            else Counter(other[1:] for other in higher_order_ngrams)
        )
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        if not context_counts:
            return compute_probability(ngram[1:])
        return (
            max(counts[ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * compute_probability(ngram[1:])
        ) / sum(context_counts)

    models = fit_identifier(
        table(spark, LABELLED_SCHEMA, [("Abra, cadabra... bard", "xx")])
    ).models
    expected = -np.log2(
        [compute_probability(eval_text[i : i + 4]) for i in range(len(eval_text) - 3)]
    ).mean()
    assert models.cross_entropies(["A barbed  cab!"])[0][0, 0] == pytest.approx(
        expected
    )


def test_ngram_pruning_preserves_low_resource_languages_and_lower_orders(spark):
    train_df = table(spark, LABELLED_SCHEMA, [*_texts(2, 60), ("Fyx wyq", "dd")])
    unpruned = fit_identifier(train_df).models
    pruned = fit_identifier(train_df, LanguageSettings(max_grams=300)).models
    assert pruned.languages == [*SYLLABLES, "dd"]
    np.testing.assert_array_equal(pruned.shares[-1], unpruned.shares[-1])
    assert len(pruned.shares[0][0]) < len(unpruned.shares[0][0])

    def compute_probabilities(models, context):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(1, 2**16 + 1)],
            np.int32,
        )
        return 2 ** -models.bits(ngrams)

    np.testing.assert_allclose(
        compute_probabilities(pruned, "zka"), compute_probabilities(unpruned, "zka")
    )
    for context in (" ka", "ka ", "aka", "alo", "oka", "ta "):
        np.testing.assert_allclose(
            compute_probabilities(pruned, context).sum(axis=1), 1
        )


def test_duplicates_do_not_shrink_training_sample(spark):
    rows = _texts(3, 50)
    settings = LanguageSettings(docs_per_language=100)
    baseline, with_duplicates = (
        fit_identifier(
            table(spark, LABELLED_SCHEMA, rows + rows[:1] * n_duplicates), settings
        ).models
        for n_duplicates in (0, 5000)
    )
    assert [len(ngrams) for ngrams, _ in with_duplicates.shares] == [
        len(ngrams) for ngrams, _ in baseline.shares
    ]
    np.testing.assert_array_equal(with_duplicates.shares[0], baseline.shares[0])


def test_unlabelled_or_empty_input(spark, identifier):
    docs_df = table(spark, LABELLED_SCHEMA, [("some words", None), (None, None)])
    result_df = identify_languages(docs_df, fit_identifier(docs_df)).select(
        "lang_pred", "rejected"
    )
    corpora.assert_rows_equal_unordered(result_df, [("und", False), ("und", True)])
    assert collect_tuples(identify_languages(docs_df.limit(0), identifier)) == []
