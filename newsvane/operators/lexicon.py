"""Lexicon-based sentiment scoring with the five VADER rules.

The rules come from Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014): capitalization, degree modifiers, negation, the
contrastive conjunction "but", and exclamation marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, signum, sqrt, when

from newsvane.operators.relational import require_columns
from newsvane.operators.vocabulary import MAX_INLINE_ENTRIES, Vocabulary

# Published VADER rule weights.
ALL_CAPS_BOOST = 0.733
DEGREE_BOOST = 0.293
DEGREE_DAMPING = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_GAIN, MAX_EXCLAMATIONS = 0.292, 4
NORMALISATION = 15

# Smaller sums are floating-point error from valences that cancel out, so they get no emphasis.
ZERO_TOLERANCE = 1e-9


def exclamation_emphasis(text: str) -> Column:
    """Compute how much exclamation marks add to the magnitude of a valence sum."""
    n_exclamations = f"octet_length({text}) - octet_length(replace({text}, '!'))"
    return expr(f"least({n_exclamations}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_GAIN}D")


def contrast_weight(token_index: str, contrast_index: str) -> str:
    """Build SQL for a token's weight based on its position relative to the first "but".

    ``contrast_index`` evaluates to -1 if the text has no "but".
    """
    return f"""
        CASE WHEN {contrast_index} < 0 OR {token_index} = {contrast_index} THEN 1D
             WHEN {token_index} < {contrast_index} THEN {BEFORE_CONTRAST}D
             ELSE {AFTER_CONTRAST}D END
    """


def compound_score(total: Column, emphasis: Column) -> Column:
    """Apply emphasis to a valence sum and normalize it to [-1, 1], rounded to four decimals."""
    boosted = total + signum(total) * emphasis
    normalized = F.round(boosted / sqrt(boosted * boosted + NORMALISATION), 4)
    return when(F.abs(total) > ZERO_TOLERANCE, normalized).otherwise(0.0)


def _valence_sum() -> Column:
    """Sum the context-adjusted valences of the sentiment words in ``_entries``.

    Spark interprets lambdas, at a cost that doubles with each level of nested arithmetic. Terms are
    therefore grouped in pairs and only evaluated for sentiment words that a rule could affect.
    """
    caps_boost = (
        rf"if(_written[i] RLIKE r'\p{{Ll}}' OR NOT _mixed_case, 0D, {ALL_CAPS_BOOST}D)"
    )
    degree = [
        f"coalesce(get(_entries, i - {distance}).degree[{distance - 1}], 0D)"
        for distance in DEGREE_DAMPING
    ]
    negation = [
        f"coalesce(get(_entries, i - {distance}).negation, 1D)"
        for distance in DEGREE_DAMPING
    ]
    boost = f"({caps_boost} + {degree[0]}) + ({degree[1]} + {degree[2]})"
    contrast = contrast_weight("i", "_contrast")
    factor = f"({negation[0]} * {negation[1]}) * ({negation[2]} * {contrast})"
    adjusted_valence = rf"""
        CASE WHEN v IS NULL OR (_no_modifiers AND _written[i] RLIKE r'\p{{Ll}}') THEN v
             ELSE (v + signum(v) * ({boost})) * ({factor}) END
    """
    valences = f"transform(_entries.valence, (v, i) -> {adjusted_valence})"
    return expr(
        f"aggregate({valences}, 0D, (total, v) -> if(v IS NULL, total, total + v))"
    )


class LexiconScorer:
    """Title scorer that adds ``vader_compound`` in [-1, 1]. Titles without sentiment words score 0.

    The lexicon has one row per lowercase ``token``. Its ``kind`` is ``word`` for a sentiment word
    with a ``valence``, ``degree`` for a modifier whose valence boosts or dampens the next three
    tokens, or ``negation``.
    """

    def __init__(
        self, lexicon: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
    ) -> None:
        require_columns(lexicon, "token", "kind", "valence")
        damped_boosts = ", ".join(
            f"valence * {damping}D" for damping in DEGREE_DAMPING.values()
        )
        entries = lexicon.selectExpr(
            "token",
            "if(kind = 'word', valence, NULL) AS valence",
            f"if(kind = 'degree', array({damped_boosts}), NULL) AS degree",
            f"if(kind = 'negation', {NEGATION_FACTOR}D, NULL) AS negation",
            "if(kind <> 'word', true, NULL) AS modifies",
        )
        self._vocabulary = Vocabulary(entries, max_inline)

    def add_scores(self, df: DataFrame) -> DataFrame:
        """See ``TitleScorer``."""
        context = {
            "_mixed_case": expr(r"title RLIKE r'\p{Ll}'"),
            "_contrast": expr("array_position(_tokens, 'but') - 1"),
            "_no_modifiers": expr(
                "array_max(_entries.modifies) IS NULL AND NOT array_contains(_tokens, 'but')"
            ),
            "_emphasis": exclamation_emphasis("title"),
        }
        return (
            self._vocabulary.look_up(df, "_tokens", "_entries")
            .withColumns(context)
            .withColumn("_total", _valence_sum())
            .withColumn(
                "vader_compound", compound_score(col("_total"), col("_emphasis"))
            )
            .drop("_entries", "_total", *context)
        )
