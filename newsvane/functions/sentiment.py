"""Column expressions for sentiment scores and class logits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    exp,
    expr,
    lit,
    transform,
    try_divide,
    when,
)

from newsvane.functions.columns import ColumnOrName, as_column, quoted

SENTIMENT_CLASSES = ("neutral", "positive", "negative")

# Lexicon scores have four decimal places, so they can be summed as fixed-point integers. The sums
# are exact, which makes means independent of partitioning and batching.
SCORE_SCALE = 10_000


def score_total(score_col: str = "vader_compound") -> Column:
    """Aggregate lexicon scores into an exact integer sum, scaled by ``SCORE_SCALE``."""
    return expr(f"sum(cast(rint({quoted(score_col)} * {SCORE_SCALE}) AS bigint))")


def mean_from_total(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean score from a ``score_total`` and its row count; null if the count is 0."""
    return try_divide(total, as_column(count) * SCORE_SCALE)


def mean_score(score_col: str = "vader_compound") -> Column:
    """Aggregate lexicon scores into a mean, including zeros and ignoring nulls."""
    return mean_from_total(score_total(score_col), F.count(score_col))


def softmax(logits: ColumnOrName) -> Column:
    """Convert an array of logits to probabilities, subtracting the maximum to avoid overflow."""
    max_logit = array_max(logits)
    exp_sum = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return transform(logits, lambda logit: exp(logit - max_logit) / exp_sum)


def argmax_class(values: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return the class with the highest value in an array; ties go to the first class listed."""
    position = array_position(values, array_max(values)).cast("int")
    return element_at(lit(list(classes)), position)


def most_frequent_sentiment(
    sentiment_col: str = "finbert_sentiment", classes: Sequence[str] = SENTIMENT_CLASSES
) -> Column:
    """Aggregate to the most frequent class, breaking ties alphabetically; neutral if all null.

    One counter per class keeps this a hash aggregate that also works on streams, unlike ``F.mode``.
    """
    sorted_classes = sorted(classes)
    sentiment = col(sentiment_col)
    counts = array(*(count_if(sentiment == name) for name in sorted_classes))
    return when(
        F.count(sentiment_col) > 0, argmax_class(counts, sorted_classes)
    ).otherwise("neutral")
