"""The complete VADER rule set, for scores comparable with other VADER implementations.

In addition to the five rules in ``lexicon``, it handles emoticons, emoji, idioms and question
marks, and special-cases "no", "never so", "without doubt", "least" and "kind of". Each rule is
one pass over the array of a title's valences, so the whole scorer is a projection.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, expr, regexp_replace, split

from newsvane.functions.text import lowercase_elements
from newsvane.operators.lexicon import (
    ALL_CAPS_BOOST,
    DEGREE_DAMPING,
    DEGREE_BOOST,
    NEGATION_FACTOR,
    compound_score,
    contrast_weight,
    exclamation_emphasis,
)
from newsvane.operators.relational import require_columns, union_by_name
from newsvane.operators.vocabulary import Vocabulary
from newsvane.storage.tables import literal_table

# VADER's negation words. Any word containing "n't" also counts as a negation.
NEGATIONS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt
    mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom shant
    shouldnt uh-uh uhuh wasnt werent without wont wouldnt
""".split()
# VADER's degree modifiers that intensify the words after them.
INTENSIFIERS = """
    absolutely amazingly awfully completely considerable considerably decidedly deeply effing
    enormous enormously entirely especially exceptional exceptionally extreme extremely fabulously
    flippin flipping frackin fracking frickin fricking friggin frigging fuckin fucking fuggin
    fugging fully greatly hella highly hugely incredible incredibly intensely major majorly more
    most particularly purely quite really remarkably so substantially thoroughly total totally
    tremendous tremendously uber unbelievably unusually utter utterly very
""".split()
# VADER's degree modifiers (words and phrases) that dampen the words after them.
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginal marginally occasional
    occasionally partly scarce scarcely slight slightly somewhat sort-of sorta sortof
""".split()
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
# VADER's idioms. An idiom's valence overrides that of a sentiment word in or just after it.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.5,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
# Published VADER constants for the additional rules.
NEVER_SO_FACTOR = 1.25
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96

_EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1FB00))


def unicode_emoji_names(spark: SparkSession) -> DataFrame:
    """Return a ``(token, description)`` table mapping emoji symbols to their Unicode names."""
    symbols = (chr(code) for block in _EMOJI_BLOCKS for code in block)
    names = {
        s: unicodedata.name(s).lower()
        for s in symbols
        if unicodedata.category(s) == "So"
    }
    return literal_table(spark, "token string, description string", names.items())


def _word(offset: int) -> str:
    return f"get(_lower, i + {offset})"


def _entry(offset: int) -> str:
    return f"get(_entries, i + {offset})"


def _phrase(start: int, end: int) -> str:
    return " || ' ' || ".join(_word(offset) for offset in range(start, end + 1))


def _all_caps_boost(offset: int) -> str:
    return f"if(get(_shouted, i + {offset}), if(v > 0, 1, -1) * {ALL_CAPS_BOOST}D, 0D)"


def _if_modifier(distance: int, rule: str) -> str:
    """Apply ``rule`` only if the word ``distance`` positions back exists and has no valence."""
    return f"if(i >= {distance} AND {_entry(-distance)}.valence IS NULL, {rule}, v)"


def _no_rule() -> str:
    return f"""
        CASE WHEN 'no' IN ({_word(-1)}, {_word(-2)})
                  OR ({_word(-3)} = 'no' AND {_word(-1)} IN ('or', 'nor'))
             THEN v * {NEGATION_FACTOR}D
             WHEN {_word(0)} = 'no' AND {_entry(1)}.valence IS NOT NULL THEN 0D
             ELSE v END
    """


def _degree_rule(distance: int) -> str:
    boost = (
        f"if(v < 0, -1, 1) * {_entry(-distance)}.degree + {_all_caps_boost(-distance)}"
    )
    return _if_modifier(
        distance, f"v + coalesce({boost}, 0D) * {DEGREE_DAMPING[distance]}D"
    )


def _negation_rule(distance: int) -> str:
    modifier = _word(-distance)
    next_word = _word(1 - distance)
    is_emphatic = is_without_doubt = "false"
    if distance > 1:
        is_emphatic = f"{modifier} = 'never' AND {next_word} IN ('so', 'this')"
        is_without_doubt = (
            f"{modifier} = 'without' AND 'doubt' IN ({next_word}, {_word(-1)})"
        )
    if distance > 2:
        is_emphatic += f" OR {_word(-1)} IN ('so', 'this')"
    factor = f"""
        CASE WHEN {is_emphatic} THEN {NEVER_SO_FACTOR}D
             WHEN {is_without_doubt} THEN 1D
             WHEN {_entry(-distance)}.negates OR contains({modifier}, 'n\\'t') THEN {NEGATION_FACTOR}D
             ELSE 1D END
    """
    return _if_modifier(distance, f"v * {factor}")


def _idiom_rule() -> str:
    idioms = ", ".join(f"'{phrase}', {valence}D" for phrase, valence in IDIOMS.items())
    spans_by_precedence = (
        (0, 2),
        (0, 1),
        (-1, 0),
        (-2, 0),
        (-2, -1),
        (-3, -1),
        (-3, -2),
    )
    lookups = ", ".join(
        f"map({idioms})[{_phrase(*span)}]" for span in spans_by_precedence
    )
    dampening = " + ".join(
        f"if({_phrase(*span)} IN {DAMPENING_PHRASES}, {DEGREE_BOOST}D, 0D)"
        for span in ((-3, -2), (-2, -1))
    )
    return _if_modifier(3, f"coalesce({lookups}, v) - ({dampening})")


def _least_rule() -> str:
    is_negated = (
        f"{_word(-1)} = 'least' AND coalesce({_word(-2)}, '') NOT IN ('at', 'very')"
    )
    return _if_modifier(1, f"if({is_negated}, v * {NEGATION_FACTOR}D, v)")


def _apply_contrast_rule(valences: str) -> str:
    """Build SQL that applies the "but" rule, reproducing a quirk of the reference implementation.

    VADER iterates over the valences but looks each up by value, so it weights the first match.
    """
    first_match = "array_position(found, found[turn]) - 1"
    weighted = (
        f"if(k = {first_match}, v * {contrast_weight('_places[k]', '_contrast')}, v)"
    )
    indices = "if(_contrast < 0, array(), transform(_places, (place, turn) -> turn))"
    return f"aggregate({indices}, {valences}, (found, turn) -> transform(found, (v, k) -> {weighted}))"


def _valence_sum() -> str:
    """Build SQL that sums all valences. Each rule updates the valence ``v`` at position ``i``."""
    rules = [_no_rule(), f"v + {_all_caps_boost(0)}"]
    for distance in DEGREE_DAMPING:
        rules += [_degree_rule(distance), _negation_rule(distance)]
    rules += [_idiom_rule(), _least_rule()]

    valences = "transform(_places, i -> _entries[i].valence)"
    for rule in rules:
        valences = f"zip_with({valences}, _places, (v, i) -> {rule})"
    return f"aggregate({_apply_contrast_rule(valences)}, 0D, (total, v) -> total + v)"


def _sentiment_positions() -> str:
    """Build SQL for the positions of words that have a valence and are not degree modifiers."""
    is_kind_of = f"{_word(0)} = 'kind' AND {_word(1)} = 'of'"
    should_skip = f"entry.valence IS NULL OR entry.degree IS NOT NULL OR ({is_kind_of})"
    return (
        f"array_compact(transform(_entries, (entry, i) -> if({should_skip}, NULL, i)))"
    )


# Words are split on whitespace and stripped of surrounding punctuation, unless two characters or
# fewer would remain: those may be emoticons such as ":-)".
_WORD_CORE_PATTERN = r"[^\s\p{Punct}]\S+[^\s\p{Punct}]"
_PUNCTUATED_WORD = rf"(?<!\S)\p{{Punct}}*+({_WORD_CORE_PATTERN})\p{{Punct}}*+(?!\S)"
_ALL_CAPS_FLAGS = (
    r"transform(_words, word -> word NOT RLIKE r'\p{Ll}' AND word RLIKE r'\p{Lu}')"
)
_QUESTION_EMPHASIS = f"""
    CASE WHEN _questions > 3 THEN {MANY_QUESTIONS_GAIN}D
         WHEN _questions > 1 THEN _questions * {QUESTION_GAIN}D
         ELSE 0D END
"""


class FullRuleScorer:
    """Adds ``vader_compound`` using the complete VADER rule set.

    ``lexicon`` has the same schema as for ``LexiconScorer``. Its degree modifiers and negations
    extend the built-in ones only if ``own_modifiers`` is set. An emoji is scored by the words of
    its ``description`` in ``emoji``, which defaults to the Unicode character names.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        emoji: DataFrame | None = None,
        *,
        own_modifiers: bool = False,
    ) -> None:
        require_columns(lexicon, "token", "kind", "valence")
        spark = lexicon.sparkSession
        boosts = dict.fromkeys(INTENSIFIERS, DEGREE_BOOST) | dict.fromkeys(
            DAMPENERS, -DEGREE_BOOST
        )
        entries = union_by_name(
            lexicon if own_modifiers else lexicon.filter("kind = 'word'"),
            literal_table(spark, "token string, built_in double", boosts.items()),
            literal_table(
                spark, "token string, kind string", [(w, "negation") for w in NEGATIONS]
            ),
        )
        self._words = Vocabulary(
            entries.groupBy("token").agg(
                expr("max(if(kind = 'word', valence, NULL)) AS valence"),
                expr(
                    "coalesce(max(if(kind = 'degree', valence, NULL)), max(built_in)) AS degree"
                ),
                expr("bool_or(kind = 'negation') AS negates"),
            )
        )
        self._emoji = Vocabulary(unicode_emoji_names(spark) if emoji is None else emoji)

    def add_scores(self, df: DataFrame) -> DataFrame:
        """See ``TitleScorer``."""
        normalized = regexp_replace("_text", r"[\p{IsWhite_Space}&&[^ ]]", " ")
        stripped = regexp_replace(normalized, _PUNCTUATED_WORD, "$1")
        tokenized = (
            self._spell_out_emoji(df)
            .withColumn("_words", array_remove(split(stripped, " "), ""))
            .withColumns(
                {
                    "_lower": lowercase_elements("_words"),
                    "_capitals": expr(_ALL_CAPS_FLAGS),
                }
            )
        )
        context_cols = {
            "_places": expr(_sentiment_positions()),
            "_shouted": expr("if(array_contains(_capitals, false), _capitals, NULL)"),
            "_contrast": expr("array_position(_lower, 'but') - 1"),
            "_questions": expr(
                "octet_length(_text) - octet_length(replace(_text, '?'))"
            ),
        }
        sum_cols = {
            "_total": expr(_valence_sum()),
            "_emphasis": exclamation_emphasis("_text") + expr(_QUESTION_EMPHASIS),
        }
        return (
            self._words.look_up(tokenized, "_lower", "_entries")
            .withColumns(context_cols)
            .withColumns(sum_cols)
            .withColumn(
                "vader_compound", compound_score(col("_total"), col("_emphasis"))
            )
            .drop(
                "_text",
                "_chunks",
                "_words",
                "_lower",
                "_capitals",
                "_entries",
                *context_cols,
                *sum_cols,
            )
        )

    def _spell_out_emoji(self, df: DataFrame) -> DataFrame:
        segments = expr(r"regexp_extract_all(title, r'\p{ASCII}++|\P{ASCII}', 0)")
        text_sql = """array_join(
            zip_with(_pieces, _emoji, (piece, emoji) -> coalesce(' ' || emoji.description, piece)),
            '')"""
        with_emoji = self._emoji.look_up(
            df.withColumn("_pieces", segments), "_pieces", "_emoji"
        )
        return with_emoji.withColumn("_text", expr(text_sql)).drop("_pieces", "_emoji")
