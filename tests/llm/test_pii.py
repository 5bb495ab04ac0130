"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvane.llm.crf import TokenGraph, SkipChainCrf
from newsvane.llm.pii import find_personal_data, fit_tagger, redact
from newsvane.llm.pii_examples import generate_examples
from newsvane.llm.pii_patterns import find_validated_spans
from tests.llm import corpora
from tests.support import collect_tuples


def _extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def _is_luhn_valid(text):
    weighted_digits = [
        d * (1 + i % 2) for i, d in enumerate(reversed(_extract_digits(text)))
    ]
    return sum(d - 9 * (d > 9) for d in weighted_digits) % 10 == 0


BASELINE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 13 <= len(_extract_digits(s)) <= 19 and _is_luhn_valid(s),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(_extract_digits(s)) <= 15),
}


def _generate_clean_texts(seed, count):
    rng = Random(seed)

    def generate_sentence():
        return (
            " ".join(corpora.generate_words(rng, rng.randint(1, 12))).capitalize() + "."
        )

    return [" ".join(generate_sentence() for _ in range(30)) for _ in range(count)]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [*enumerate(_generate_clean_texts(0, 300)), *corpora.EDGE_CASE_ROWS]
    return fit_tagger(corpora.documents(spark, rows))


def _find_pii(tagger, text):
    return [
        (pii_type, text[start:end])
        for pii_type, start, end, _ in next(tagger.find([text]))
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+- (_é0", "a@b.c", "1.2", ".256", "4111", "1111", "+1 555"]
        )
    )
)
def test_linear_time_patterns_match_baseline_regexes(parts):
    text = "".join(parts)
    assert find_validated_spans(text) == [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASELINE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(("skip_edges", "tolerance"), [([], 0.005), ([(0, 4)], 0.03)])
def test_belief_propagation_is_close_to_exact_inference(skip_edges, tolerance):
    rng = np.random.default_rng(0)
    edges = [[(i, i + 1) for i in range(4)], skip_edges]
    model = SkipChainCrf(rng.normal(size=(1, 3, 5)), rng.normal(size=(2, 3, 3)))
    neighbours = np.full((4, 5), -1)
    exact = np.zeros((3, 5))
    for edge_type, pairs in enumerate(edges):
        for left, right in pairs:
            neighbours[2 * edge_type, left], neighbours[2 * edge_type + 1, right] = (
                right,
                left,
            )
    for labels in product(range(3), repeat=5):
        score = model.unary[0, labels, range(5)].sum()
        score += sum(
            model.pairwise[k, labels[a], labels[b]] for k in (0, 1) for a, b in edges[k]
        )
        exact[labels, range(5)] += np.exp(score)
    marginals = model.marginals(TokenGraph(np.arange(5)[None], neighbours))
    assert np.abs(marginals - exact / exact.sum(axis=0)).max() < tolerance


def test_context_cue_propagates_label_to_distant_mention(tagger):
    text_without_cue = f"{_generate_clean_texts(1, 1)[0]} Kalo mine Zorblat's suta."
    assert _find_pii(tagger, text_without_cue) == []
    assert (
        _find_pii(tagger, f"Kalo Dr. Zorblat mine. {text_without_cue}")
        == [("name", "Zorblat")] * 2
    )


def test_held_out_precision_and_recall(tagger):
    texts, annotations = zip(
        *generate_examples(_generate_clean_texts(2, 50), 200, seed=99), strict=True
    )
    expected = {(i, *span[:2]) for i, spans in enumerate(annotations) for span in spans}
    predicted = {
        (i, *span[:2]) for i, spans in enumerate(tagger.find(texts)) for span in spans
    }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_no_false_positives_on_clean_or_repetitive_texts(tagger):
    texts = [
        *_generate_clean_texts(3, 200),
        "Kalo " * 50,
        "Kalo, " * 50,
        "Kalo Mine.\nSu ta. Re.\n" * 40,
    ]
    assert not any(tagger.find(texts))


def test_detects_and_redacts_pii_spans(spark, tagger):
    text = "😀 a.b@mail.example, 192.0.2.7, 4111 1111 1111 1111 or +1 (202) 555-0100; not 1.2.3.256"
    redacted = "😀 <EMAIL>, <IP>, <CARD> or <PHONE>; not 1.2.3.256"
    filler = "kalo " * 300_000 + "a" * 200_000 + " ka "
    docs_df = corpora.documents(
        spark, [(1, text), (2, filler + text), *corpora.EDGE_CASE_ROWS]
    )
    spans = (
        find_personal_data(docs_df, tagger).filter("doc_id = 1").first().personal_data
    )
    assert collect_tuples(spans) == [
        (*span, True) for span in find_validated_spans(text)
    ]
    expected = [(1, redacted), (2, filler + redacted), *corpora.EDGE_CASE_ROWS]
    corpora.assert_rows_equal_unordered(
        redact(docs_df, tagger).select("doc_id", "text"), expected
    )


def test_fits_usable_tagger_on_empty_corpus(spark):
    docs_df = corpora.documents(spark, [])
    tagger = fit_tagger(docs_df)
    assert collect_tuples(find_personal_data(docs_df, tagger)) == []
    assert _find_pii(tagger, 'the token = "0a1b2c3d4e5f6a7b" was') == [
        ("secret", "0a1b2c3d4e5f6a7b")
    ]
