"""Tokenization and keyword matching for headlines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    upper,
)

from newsvane.functions.columns import ColumnOrName

# "a-z" is a subset of \p{L}; listing it first skips the Unicode table lookup for most characters.
_LETTER_OR_DIGIT = r"a-z\p{L}\p{Nd}"


def tokens(text: ColumnOrName) -> Column:
    """Extract tokens of letters, digits and apostrophes, preserving case. "don't" is one token."""
    return regexp_extract_all(text, lit(f"[{_LETTER_OR_DIGIT}']++"), 0)


def lowercase_elements(words: ColumnOrName) -> Column:
    """Lowercase every element of an array."""
    return transform(words, lambda word: lower(word))


def extract_candidate_symbols(text: ColumnOrName) -> Column:
    """Extract distinct alphanumeric tokens, uppercased. "Acme's" yields ACME and S."""
    candidates = regexp_extract_all(text, lit(f"[{_LETTER_OR_DIGIT}]++"), 0)
    return array_distinct(transform(candidates, lambda token: upper(token)))


def match_keywords(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return whole-word keyword matches (ignoring ASCII case), lowercased, distinct and sorted."""
    if not keywords or not all(keywords):
        raise ValueError("keywords must be a non-empty list of non-empty words")
    alternation = "|".join(
        re.escape(word) for word in sorted(keywords, key=len, reverse=True)
    )
    pattern = lit(f"[^{_LETTER_OR_DIGIT}]((?i:{alternation}))(?![{_LETTER_OR_DIGIT}])")
    matches = regexp_extract_all(concat(lit(" "), text), pattern, 1)
    return sort_array(array_distinct(lowercase_elements(matches)))
