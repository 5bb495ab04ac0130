"""Edge-case tests for column functions."""

from __future__ import annotations

import math
from datetime import date

import pytest

from newsvane.functions import cleaning, labels, sentiment, signals, text
from tests.support import table, collect_tuples


def evaluate(spark, data_type, values, column_fn):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [value for (value,) in collect_tuples(df.select(column_fn("x")))]


def check(spark, data_type, cases, column_fn):
    assert evaluate(spark, data_type, cases, column_fn) == list(cases.values())


def test_normalize_symbol_trims_whitespace_and_keeps_leading_zeros(spark):
    cases = {
        "\t acme \n": "ACME",
        "\u00a000417\u3000": "00417",
        "a b": "A B",
        " ": "",
        None: None,
    }
    check(spark, "string", cases, cleaning.normalize_symbol)


def test_parses_only_valid_iso_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", " 2024-02-29T25:00", "2024-02-29 x"], date(2024, 2, 29)
    )
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-29x", "2024", "0000-01-01", "", None]
    )
    check(spark, "string", valid | invalid, cleaning.parse_day)


def test_parses_only_plain_decimals(spark):
    cases = {"-1.50": -1.5, "007": 7.0} | dict.fromkeys(
        ["NaN", "1,204.50", "", "1d", "Infinity"]
    )
    check(spark, "string", cases, cleaning.parse_decimal)


def test_non_finite_values_become_null(spark):
    cases = {0.0: 0.0, -2.5: -2.5} | dict.fromkeys(
        [math.nan, math.inf, -math.inf, None]
    )
    check(spark, "double", cases, cleaning.finite)


def test_maps_text_and_numeric_labels_to_binary(spark):
    cases = {
        " Buy ": 1,
        "BEAR": 0,
        "true": 1,
        "0": 0,
        "HOLD": None,
        "1.0": None,
        None: None,
    }
    check(spark, "string", cases, labels.binary_from_text)
    check(
        spark,
        "double",
        {1.0: 1, 0.0: 0, 0.5: None, math.nan: None},
        labels.binary_from_number,
    )


def test_zero_return_is_sell_and_label_thresholds_are_exclusive(spark):
    check(
        spark, "double", {1e-12: "BUY", 0.0: "SELL", None: None}, labels.direction_label
    )
    cases = {0.26: "BUY", 0.25: None, -0.25: None, -0.26: "SELL"}
    check(
        spark,
        "double",
        cases,
        lambda fwd_return: labels.threshold_label(fwd_return, 0.25),
    )


def test_signal_thresholds_are_inclusive_and_buy_takes_precedence(spark):
    cases = {0.6: "BUY", 0.59: "HOLD", 0.41: "HOLD", 0.4: "SELL"}
    check(spark, "double", cases, lambda p_up: signals.trade_signal(p_up, 0.6, 0.4))
    check(
        spark, "double", {0.5: "BUY"}, lambda p_up: signals.trade_signal(p_up, 0.5, 0.5)
    )
    check(spark, "double", {0.5: 0.0, 0.25: 0.5, 1.0: 1.0}, signals.confidence)
    check(spark, "double", {0.5: 0, 0.51: 1}, signals.hard_prediction)


def test_keywords_match_whole_words_ignoring_ascii_case(spark):
    cases = {
        "TAIWAN's non-military u.s. taiwan": ["military", "taiwan", "u.s."],
        "military taiwan": ["military", "taiwan"],
        "Taiwanese paramilitary ätaiwan taiwan2 uxsx": [],
        None: None,
    }
    keywords = ["Taiwan", "military", "U.S."]
    check(spark, "string", cases, lambda title: text.match_keywords(title, keywords))


def test_softmax_is_numerically_stable_and_argmax_picks_first_on_ties(spark):
    logits = [[0.0, 0.0], [1e6, -1e6], [1.0, 2.0]]
    probabilities = evaluate(spark, "array<double>", logits, sentiment.softmax)
    assert probabilities == [
        [0.5, 0.5],
        [1.0, 0.0],
        pytest.approx([0.26894142, 0.73105858]),
    ]
    classes = evaluate(
        spark, "array<double>", logits, lambda x: sentiment.argmax_class(x, "ab")
    )
    assert classes == ["a", "a", "b"]


def test_most_frequent_sentiment_breaks_ties_alphabetically_and_defaults_to_neutral(
    spark,
):
    rows = [
        (1, "positive"),
        (1, "negative"),
        (2, None),
        (3, "positive"),
        (3, None),
        (3, None),
    ]
    grouped = table(spark, "day int, finbert_sentiment string", rows).groupBy("day")
    mode_by_day = dict(collect_tuples(grouped.agg(sentiment.most_frequent_sentiment())))
    assert mode_by_day == {1: "negative", 2: "neutral", 3: "positive"}
