"""Detect licence statements using ordered regex rules.

A keyword prefilter selects the rules to evaluate, so most texts need no regex matching.
Overlapping detections are then resolved: a match contained in a longer one is suppressed, and
partial overlaps are decided by priority. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    expr,
    lit,
)

from newsvane.llm import license_rules
from newsvane.llm.batches import Columns, add_columns
from newsvane.llm.documents import text_or_empty
from newsvane.llm.words import iter_word_batches
from newsvane.operators.relational import require_columns

MAX_PRIORITY = 100

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in ascii_lowercase + digits
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_DETECTION_SCHEMA = (
    "label: string, start: long, end: long, priority: int, core: boolean, kept: boolean"
)


@dataclass(frozen=True)
class Rule:
    """A regex over lowercase, single-spaced words, evaluated only if one of its keywords occurs.

    A rule without a label only suppresses other matches. ``core`` marks plain licence names.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    core: bool = False


def parse_rules(table: str, *, core: bool = False) -> list[Rule]:
    """Parse a rule table in the format described in ``license_rules``."""
    rules, priority = [], 0
    for line in filter(None, table.splitlines()):
        if line.startswith("["):
            priority = int(line.strip("[]"))
            continue
        label, keywords, pattern = line.split(maxsplit=2)
        pattern = re.sub(
            r"<(\w+)>", lambda match: license_rules.PHRASES[match[1]], pattern
        )
        label = None if label == "-" else label
        rules.append(Rule(label, tuple(keywords.split(",")), pattern, priority, core))
    return rules


def default_rules() -> list[Rule]:
    """Return the built-in rules."""
    return parse_rules(license_rules.CORE_RULES, core=True) + parse_rules(
        license_rules.RULES
    )


class _Hit(NamedTuple):
    start: int
    end: int
    priority: int
    rule: int


def _resolve_overlaps(hits: Iterable[_Hit], n_words: int) -> set[_Hit]:
    """Drop nested hits, then resolve partial overlaps by priority, length and rule order."""
    outermost, max_end = [], 0
    for hit in sorted(
        hits, key=lambda hit: (hit.start, -hit.end, -hit.priority, hit.rule)
    ):
        if hit.end > max_end:
            outermost.append(hit)
            max_end = hit.end
    selected = set()
    is_covered = np.zeros(n_words, bool)
    for hit in sorted(
        outermost, key=lambda hit: (-hit.priority, hit.start - hit.end, hit.rule)
    ):
        if not is_covered[hit.start : hit.end].any():
            is_covered[hit.start : hit.end] = True
            selected.add(hit)
    return selected


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = list(rules)
        self._patterns: dict[int, re.Pattern] = {}
        self._gates = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gates)

    def _pattern(self, rule_id: int) -> re.Pattern:
        if rule_id not in self._patterns:
            self._patterns[rule_id] = re.compile(
                f" (?:{self._rules[rule_id].pattern})(?= )".encode()
            )
        return self._patterns[rule_id]

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its detections, sorted by position."""
        chunks, keywords, n_words = [], set(), 0
        for words in filter(
            None, iter_word_batches(text.lower().translate(_TO_SPACES))
        ):
            chunks.append(b" ".join(words))
            keywords |= self._keywords.intersection(words)
            n_words += len(words)
        normalized = b" ".join([b"", *chunks, b""])
        candidates = {
            rule_id for keyword in keywords for rule_id in self._gates[keyword]
        }
        matches = [
            (i, m.span())
            for i in candidates
            for m in self._pattern(i).finditer(normalized)
        ]
        if not matches:
            return n_words, []

        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        hits = sorted(
            _Hit(
                *np.searchsorted(space_offsets, span).tolist(),
                self._rules[i].priority,
                i,
            )
            for i, span in matches
        )
        selected = _resolve_overlaps(hits, n_words)
        rules = self._rules
        return n_words, [
            (rules[h.rule].label, *h[:3], rules[h.rule].core, h in selected)
            for h in hits
        ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, all ``detections``, the resulting ``licenses`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters. A detection spans the
    zero-based word range ``[start, end)`` and is ``kept`` unless another suppresses it.
    ``licenses`` holds the sorted, distinct labels of the kept detections and ``score`` is their
    highest priority, scaled to [0, 1]. A text with no licences, such as an empty one, scores 0.
    """
    require_columns(docs, "text")
    scanner = _Scanner(default_rules() if rules is None else rules)

    def scan_batch(texts: pa.Array) -> Columns:
        return list(zip(*map(scanner.scan, texts.to_pylist()), strict=True))

    schema = f"n_words long, detections array<struct<{_DETECTION_SCHEMA}>>"
    valid_detections = expr(
        "filter(detections, found -> found.kept AND found.label IS NOT NULL)"
    )
    summary = {
        "licenses": array_sort(array_distinct(valid_detections["label"])),
        "score": coalesce(
            array_max(valid_detections["priority"]) / MAX_PRIORITY, lit(0.0)
        ),
    }
    return add_columns(
        docs, text_or_empty().cast("binary"), scan_batch, schema
    ).withColumns(summary)
