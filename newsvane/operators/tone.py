"""Classify headline tone with a pretrained linear text model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from newsvane.functions.columns import quoted
from newsvane.functions.sentiment import SENTIMENT_CLASSES, softmax, argmax_class
from newsvane.operators.relational import require_columns
from newsvane.operators.vocabulary import MAX_INLINE_ENTRIES, Vocabulary

# Maximum input sequence length of a tone model, in tokens.
MODEL_INPUT_TOKENS = 512
BIAS_TOKEN = "[bias]"


def decode_logits(df: DataFrame, logits_col: str, classes: Sequence[str]) -> DataFrame:
    """Replace the logits array with ``p_<class>`` probabilities and a ``finbert_sentiment`` label.

    ``classes`` must match the model's output order, or the results will be mislabeled.
    """
    probabilities = {
        f"p_{name}": expr(f"_shares[{i}]") for i, name in enumerate(classes)
    }
    return (
        df.withColumn("_shares", softmax(logits_col))
        .withColumns(
            {**probabilities, "finbert_sentiment": argmax_class(logits_col, classes)}
        )
        .drop("_shares", logits_col)
    )


class LinearToneModel:
    """Linear classifier that adds class probabilities and ``finbert_sentiment``.

    The weights table has a ``token`` column and one ``w_<class>`` column per class, in hundredths
    of a logit. The ``[bias]`` token holds the intercepts. Ties resolve to the first class listed.
    """

    def __init__(
        self,
        weights: DataFrame,
        classes: Sequence[str] = SENTIMENT_CLASSES,
        max_inline: int = MAX_INLINE_ENTRIES,
    ) -> None:
        weight_cols = [f"w_{name}" for name in classes]
        require_columns(weights, "token", *weight_cols)
        self.classes = tuple(classes)
        weight_exprs = [
            f"double({quoted(name)}) AS w{i}" for i, name in enumerate(weight_cols)
        ]
        self._vocabulary = Vocabulary(
            weights.selectExpr("token", *weight_exprs), max_inline
        )
        self._bias = self._vocabulary.entry(BIAS_TOKEN)

    def add_scores(self, df: DataFrame) -> DataFrame:
        """See ``TitleScorer``."""
        logits = ", ".join(
            f"aggregate(_weights, {self._bias.get(field) or 0.0!r}D, "
            f"(total, token) -> total + coalesce(token.{field}, 0D)) / 100"
            for field in (f"w{i}" for i in range(len(self.classes)))
        )
        df = df.withColumn("_input", F.slice("_tokens", 1, MODEL_INPUT_TOKENS))
        with_weights = self._vocabulary.look_up(df, "_input", "_weights")
        with_logits = with_weights.withColumn("_logits", expr(f"array({logits})"))
        return decode_logits(
            with_logits.drop("_input", "_weights"), "_logits", self.classes
        )
