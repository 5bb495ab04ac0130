"""Tests for the lexicon scorers and sentiment classifiers."""

from __future__ import annotations

import math
import string
from random import Random

import numpy as np
import pytest

from newsvane.errors import MissingInputError, NotEnoughDataError
from newsvane.models.tone_classifier import NaiveBayesSentimentModel
from newsvane.models.transformer import TransformerSentimentModel
from newsvane.operators import lexicon_full
from newsvane.operators.lexicon import LexiconScorer
from newsvane.operators.lexicon_full import FullRuleScorer
from newsvane.operators.scoring import distinct_titles, score_titles
from newsvane.operators.tone import LinearToneModel
from newsvane.plans import sentiment
from newsvane.plans.shared import Inputs
from newsvane.schemas import SCHEMAS
from tests.awkward_tables import LEXICON
from tests.support import assert_same_rows, sql_result, table, collect_tuples

VALENCES = {
    ":)": 2.0,
    "bad": -2.5,
    "bomb": -2.2,
    "death": -2.9,
    "funny": 1.9,
    "good": 1.9,
    "great": 3.1,
    "grinning": 1.5,
    "handsome": 2.2,
    "horrible": -2.5,
    "kind": 2.4,
    "no": -1.2,
    "smart": 1.7,
    "sux": -1.5,
    "uncompelling": -0.9,
}


def normalize_score(total):
    return round(total / math.sqrt(total * total + 15), 4)


def scores(spark, titles, scorer):
    scored_df = score_titles(
        table(spark, "title string", [(title,) for title in titles]), scorer
    )
    return {row[0]: row[-1] for row in collect_tuples(scored_df)}


@pytest.fixture(scope="module")
def full_scorer(spark):
    entries = [(token, "word", valence) for token, valence in VALENCES.items()]
    return FullRuleScorer(table(spark, SCHEMAS["sentiment_lexicon"], entries))


def test_lexicon_scorer_applies_all_five_rules(spark):
    raw_scores = {
        "nothing known!": 0,
        "good": 1.9,
        "GOOD talks": 1.9 + 0.733,
        "GOOD TALKS": 1.9,
        "very bad": -1.9 - 0.293,
        "slightly a b good": 1.9 - 0.293 * 0.9,
        "very a b c good": 1.9,
        "don't, not good": 1.9 * 0.74**2,
        "good but bad but great": 1.9 * 0.5 + (3.1 - 1.9) * 1.5,
        "bad!!!!!!": -1.9 - 4 * 0.292,
        "good bad!": 0,
    }
    scorer = LexiconScorer(table(spark, SCHEMAS["sentiment_lexicon"], LEXICON))
    assert scores(spark, raw_scores, scorer) == {
        title: normalize_score(s) for title, s in raw_scores.items()
    }


def test_full_scorer_matches_published_vader_examples(spark, full_scorer):
    expected = {
        "VADER is smart, handsome, and funny.": 0.8316,
        "VADER is smart, handsome, and funny!": 0.8439,
        "VADER is very smart, handsome, and funny.": 0.8545,
        "VADER is VERY SMART, handsome, and FUNNY.": 0.9227,
        "VADER is VERY SMART, handsome, and FUNNY!!!": 0.9342,
        "VADER is VERY SMART, uber handsome, and FRIGGIN FUNNY!!!": 0.9469,
        "VADER is not smart, handsome, nor funny.": -0.7424,
        "The book was good.": 0.4404,
        "At least it isn't a horrible book.": 0.431,
        "The book was only kind of good.": 0.3832,
        "The plot was good, but the characters are uncompelling "
        "and the dialog is not great.": -0.7042,
        "Today SUX!": -0.5461,
        "Not bad at all": 0.431,
    }
    assert scores(spark, expected, full_scorer) == expected


def test_full_scorer_handles_special_cases(spark, full_scorer):
    raw_scores = {
        "": 0,
        "talks :)": 2.0,
        "talks😀": 1.5,
        "good?": 1.9,
        '("good")\u00a0so-so,\n': 1.9,
        "no, thanks": 0,
        "good???": 1.9 + 3 * 0.18,
        "good????": 1.9 + 0.96,
        "no": -1.2,
        "no good": 1.9 * -0.74,
        "never this good": 1.9 * 1.25,
        "without doubt good": 1.9,
        "the least good": 1.9 * -0.74,
        "at least good": 1.9,
        "the deal is the bomb": 3,
        "a kiss of death": -1.5,
        "good but good": 1.9 * 0.5 + 1.9 * 1.5,
        "it is the bomb but he is grinning": 3 * 0.5 * 0.5 + 1.5,
    }
    assert scores(spark, raw_scores, full_scorer) == {
        title: normalize_score(s) for title, s in raw_scores.items()
    }


def test_lexicon_defined_modifiers_are_opt_in(spark):
    entries = [("ok", "word", 2), ("nix", "negation", 0)]
    lexicon_df = table(spark, SCHEMAS["sentiment_lexicon"], entries)
    for enabled, total in ((False, 2), (True, 2 * -0.74)):
        scorer = FullRuleScorer(lexicon_df, own_modifiers=enabled)
        assert scores(spark, ["nix ok"], scorer) == {"nix ok": normalize_score(total)}


def reference_vader_score(title):
    """Compute the full VADER score in pure Python for a title without emoji, "!" or "?"."""
    token_pairs = [(raw.strip(string.punctuation), raw) for raw in title.split()]
    tokens = [stripped if len(stripped) > 2 else raw for stripped, raw in token_pairs]
    is_mixed_case = not all(map(str.isupper, tokens))
    words = [(word.lower(), is_mixed_case and word.isupper()) for word in tokens]
    padded = [("", False)] * 3 + words + [("", False)] * 2
    lower = [word for word, _ in words]
    valences = [
        valence_in_context(dict(enumerate(padded[n : n + 6], -3)))
        for n in range(len(words))
    ]
    for i in range(len(valences) if "but" in lower else 0):
        first_match = valences.index(valences[i])
        valences[first_match] *= 0.5 if first_match < lower.index("but") else 1.5
    return normalize_score(sum(valences))


def valence_in_context(window):
    """Return the valence at offset 0, given a mapping of offset to (word, has caps emphasis)."""
    word = {offset: text for offset, (text, _) in window.items()}
    boosters = dict.fromkeys(lexicon_full.INTENSIFIERS, 0.293)
    boosters |= dict.fromkeys(
        [*lexicon_full.DAMPENERS, *lexicon_full.DAMPENING_PHRASES], -0.293
    )

    def get_phrase(first, last):
        return " ".join(word[offset] for offset in range(first, last + 1))

    def get_caps_boost(offset):
        return window[offset][1] * (0.733 if valence > 0 else -0.733)

    if word[0] not in VALENCES or get_phrase(0, 1) == "kind of":
        return 0
    valence = VALENCES[word[0]]
    if "no" in (word[-1], word[-2]) or (word[-3] == "no" and word[-1] in ("or", "nor")):
        valence *= -0.74
    elif word[0] == "no" and word[1] in VALENCES:
        valence = 0
    valence += get_caps_boost(0)
    modifier_offsets = [
        pos for pos in (-1, -2, -3) if word[pos] and word[pos] not in VALENCES
    ]
    for pos in modifier_offsets:
        words_between = [word[offset] for offset in range(pos + 1, 0)]
        if word[pos] in boosters:
            valence += (
                boosters[word[pos]] * (-1 if valence < 0 else 1) + get_caps_boost(pos)
            ) * (1.05 + pos / 20)
        emphasis_candidates = (
            words_between[:1] * (word[pos] == "never") + words_between[1:]
        )
        if {"so", "this"} & set(emphasis_candidates):
            valence *= 1.25
        elif word[pos] in lexicon_full.NEGATIONS or "n't" in word[pos]:
            valence *= (
                1 if word[pos] == "without" and "doubt" in words_between else -0.74
            )
    if -3 in modifier_offsets:
        for span in ((-3, -2), (-3, -1), (-2, -1), (-2, 0), (-1, 0), (0, 1), (0, 2)):
            valence = lexicon_full.IDIOMS.get(get_phrase(*span), valence)
        valence += boosters.get(get_phrase(-3, -2), 0) + boosters.get(
            get_phrase(-2, -1), 0
        )
    return valence * (
        -0.74 if word[-1] == "least" and word[-2] not in ("at", "very") else 1
    )


def test_full_scorer_matches_reference_on_random_titles(spark, full_scorer):
    fragments = (
        "good|GOOD|bad,|(great)|no|NO|kind|of|never|so|this|without|doubt|least|at|very|VERY|"
        "barely|isn't|not|nor|but|the|bomb|kiss of death|bad ass|yeah right|just enough|:)|"
        "...|talks"
    ).split("|")
    rng = Random(0)
    titles = {
        " ".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(5000)
    }
    assert scores(spark, titles, full_scorer) == {
        title: reference_vader_score(title) for title in titles
    }


def test_full_scorer_scores_all_edge_case_titles(spark, awkward_dir):
    scored = dict(
        collect_tuples(sentiment.lexicon_sentiment_full_rules(spark, awkward_dir))
    )
    assert (
        scored.keys()
        == dict(collect_tuples(sql_result(awkward_dir, "lexicon_sentiment"))).keys()
    )
    assert all(-1 <= score <= 1 for score in scored.values())


def test_scores_are_unchanged_when_vocabulary_exceeds_inline_limit(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    titles_df = distinct_titles(inputs.headlines)
    scorer = LexiconScorer(inputs.read("sentiment_lexicon"), max_inline=2)
    assert_same_rows(
        score_titles(titles_df, scorer), sql_result(awkward_dir, "lexicon_sentiment")
    )
    tone_model = LinearToneModel(inputs.read("tone_weights"), max_inline=2)
    assert_same_rows(
        score_titles(titles_df, tone_model), sql_result(awkward_dir, "headline_tone")
    )


def test_linear_model_supports_custom_classes_without_bias(spark):
    weights_df = table(spark, "token string, w_calm int, w_tense int", [("war", 0, 80)])
    model = LinearToneModel(weights_df, ["calm", "tense"])
    assert scores(spark, ["WAR", None], model) == {"WAR": "tense", "": "calm"}


def test_transformer_decodes_predictions_using_its_class_order(spark):
    def load_classifier():
        return lambda titles: np.array([[len(title), 2.5] for title in titles], float)

    model = TransformerSentimentModel(load_classifier, ["long", "short"])
    assert scores(spark, ["abc", "ab", None], model) == {
        "abc": "long",
        "ab": "short",
        "": "short",
    }


def test_missing_onnx_model_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="model.onnx"):
        TransformerSentimentModel.from_onnx(spark, str(tmp_path))


def test_trained_tone_model_beats_majority_class_baseline_on_holdout(
    spark, medium_dir, tmp_path
):
    result = sentiment.train_tone_model(spark, medium_dir, tmp_path).toPandas()
    labeled = result.dropna(subset="tone_label")
    accuracy = (labeled.tone_label == labeled.predicted_tone).mean()
    assert accuracy > labeled.tone_label.value_counts(normalize=True).max() + 0.25
    classes = NaiveBayesSentimentModel.load(spark, f"{tmp_path}/tone_model").classes
    assert (
        classes
        == sorted(set(result.predicted_tone))
        == ["negative", "neutral", "positive"]
    )
    assert result.headline_id.is_unique


def test_naive_bayes_requires_valid_labels_but_accepts_single_class(spark):
    schema = "title string, tone_label string"
    with pytest.raises(NotEnoughDataError):
        NaiveBayesSentimentModel.fit(
            table(spark, schema, [("a", None), ("b", "Positive")])
        )
    model = NaiveBayesSentimentModel.fit(table(spark, schema, [(None, "positive")]))
    assert scores(spark, ["anything"], model) == {"anything": "positive"}
