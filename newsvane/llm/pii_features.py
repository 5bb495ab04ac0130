"""Extract features and build token graphs for the PII tagger.

Text is tokenized on ASCII whitespace. Attributes are computed once per distinct token.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsvane.llm.crf import TokenGraph
from newsvane.llm.words import extend_hash, look_up, translate_code_points, hash_words

_TOKEN = re.compile(r"[^ \t-\r]+")
# Token attributes: the lowercased token, its word shape (e.g. "Xx." for "Prof."), and its
# character class flags combined with its length bin.
_WORD, _SHAPE, _MIX = range(3)
# Feature templates as (attribute, offset from the current token) pairs.
_TEMPLATES = (
    *((_WORD, offset) for offset in (-3, -2, -1, 0, 1, 2)),
    *((_SHAPE, offset) for offset in (-1, 0, 1)),
    (_MIX, 0),
)
# Tokens linked by a skip edge also use each other's context words at these offsets as features.
_SHARED_CUES = (-2, -1)
_MAX_TEMPLATE_OFFSET = max(abs(offset) for _, offset in _TEMPLATES)
_LENGTH_BINS = (2, 3, 5, 8, 12, 16, 24)
_MIN_LINKED_LENGTH = 3


def _classify_char(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    return "9" if character.isdigit() else character if character.isascii() else "?"


def _normalize_stem_char(character: str) -> str:
    return character.lower()[0] if character.isalnum() or character == " " else "\0"


def token_spans(text: str) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` offsets of each token."""
    return [match.span() for match in _TOKEN.finditer(text)]


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts: a text index and type id per token, and attributes and a stem per type.

    Types that share a stem differ only in case, punctuation or a possessive suffix.
    Only types containing an uppercase letter or a digit have a stem; the rest use 0.
    """

    owners: np.ndarray
    types: np.ndarray
    attributes: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        """Tokenize texts, replacing blank ones with "." so that each has at least one token."""
        trimmed = pa.array(
            [text.strip(" \t\n\v\f\r") or "." for text in texts], pa.large_string()
        )
        token_lists = pc.ascii_split_whitespace(trimmed)
        encoded = token_lists.flatten().dictionary_encode()
        joined = " ".join(encoded.dictionary.to_numpy(zero_copy_only=False)) + " "
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()

        classes = translate_code_points(joined, _classify_char).astype(np.uint8)
        shapes = classes[np.append(True, classes[1:] != classes[:-1])].tobytes()
        starts = np.cumsum(lengths + 1) - lengths - 1
        has_class = {
            c: np.logical_or.reduceat(classes == ord(c), starts) for c in "Xx9@"
        }
        class_mix = np.searchsorted(_LENGTH_BINS, lengths, side="right")
        for flags in has_class.values():
            class_mix = 2 * class_mix + flags

        stems = translate_code_points(
            joined.replace("'s ", " ").replace("’s ", " "), _normalize_stem_char
        )
        stems = stems[stems > 0].tobytes().decode("utf-32-le").replace(" ", "_ ")
        is_linkable = (has_class["X"] | has_class["9"]) & (
            lengths >= _MIN_LINKED_LENGTH
        )
        return cls(
            np.repeat(np.arange(len(texts)), token_lists.value_lengths()),
            encoded.indices.to_numpy().astype(np.intp),
            np.stack(
                [hash_words(joined.lower().encode()), hash_words(shapes), class_mix]
            ),
            hash_words(stems.encode()) * is_linkable,
        )

    def _neighbours(self) -> np.ndarray:
        chain_sources = np.flatnonzero(self.owners[1:] == self.owners[:-1])
        stems = self.stems[self.types]
        mentions = np.flatnonzero(stems)
        entities = extend_hash(stems[mentions], self.owners[mentions])
        order = np.argsort(entities, kind="stable")
        mentions = mentions[order]
        repeat_idx = np.flatnonzero(
            (np.diff(entities[order]) == 0) & (np.diff(mentions) > _MAX_TEMPLATE_OFFSET)
        )

        neighbours = np.full((4, len(self.types)), -1)
        edges = (chain_sources, chain_sources + 1), (
            mentions[repeat_idx],
            mentions[repeat_idx + 1],
        )
        for direction, (left, right) in zip((0, 2), edges, strict=True):
            neighbours[direction, left], neighbours[direction + 1, right] = right, left
        return neighbours

    def graph(self, vocabulary: np.ndarray) -> TokenGraph:
        """Build a graph whose features are 1-based indices into the sorted ``vocabulary``.

        Unknown attributes map to 0. The last feature flags tokens equal to an adjacent token.
        """
        feature_ids = np.arange(1, len(vocabulary) + 1)
        positions = np.arange(len(self.types)) + _MAX_TEMPLATE_OFFSET * (
            self.owners + 1
        )
        padded = np.zeros(
            (len(self.attributes), positions[-1] + _MAX_TEMPLATE_OFFSET + 1), np.intp
        )
        for row, values in zip(padded, self.attributes, strict=True):
            row[positions] = look_up(vocabulary, feature_ids, values, 0)[self.types]
        features = [
            padded[attribute][positions + offset] for attribute, offset in _TEMPLATES
        ]
        neighbours = self._neighbours()
        for offset in _SHARED_CUES:
            context_words = np.append(padded[_WORD][positions + offset], 0)
            features += list(context_words[neighbours[2:]])
        is_repeat = np.diff(self.types, prepend=-1, append=-1) == 0
        is_repeat &= np.diff(self.owners, prepend=-1, append=-1) == 0
        return TokenGraph(
            np.stack([*features, is_repeat[:-1] | is_repeat[1:]]), neighbours
        )
