"""Detect and redact personally identifiable information (PII).

Regex patterns with validation detect fixed-format PII. A skip-chain conditional random field (CRF)
adds context-dependent entities and propagates a label from one mention of a name to the others.
The model is small enough to ship to every task, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from newsvane.llm.batches import Columns, add_columns, decoded, iter_equal_runs, runs
from newsvane.llm.crf import SkipChainCrf
from newsvane.llm.documents import text_or_empty
from newsvane.llm.pii_examples import Example, generate_examples
from newsvane.llm.pii_features import Tokens, token_spans
from newsvane.llm.pii_patterns import Span, find_validated_spans
from newsvane.operators.relational import require_columns

KINDS = ("email", "ip", "card", "phone", "name", "address", "id", "secret")
# The model is not trained on IP addresses or card numbers, which require numeric validation.
_LABELS = (None, "email", "phone", "name", "address", "id", "secret")
_EXAMPLES_PER_BATCH = 32
_EXCERPT_CHARS = 400
# Skip edges stay within a section of about this many characters, which bounds memory per text.
_SECTION_CHARS = 1 << 21
# Shorter texts are batched into one graph of about this many characters.
_GRAPH_CHARS = 1 << 19
_TOKEN_BOUNDARY = re.compile(r"[^ \t-\r][ \t-\r]++(?!\Z)")
# Minimum number of batches an attribute must appear in to become a feature.
_MIN_BATCHES = 3
# Matches a token span without its surrounding punctuation or possessive suffix.
_TRIMMED_SPAN = re.compile(r"[(+]?\w(?:.*\w)?(?<!['’]s)", re.DOTALL)


def _split_sections(text: str) -> Iterator[str]:
    start = 0
    while boundary := _TOKEN_BOUNDARY.search(text, start + _SECTION_CHARS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _spans_to_labels(text: str, spans: Iterable[Span]) -> np.ndarray:
    starts, ends = np.array(token_spans(text) or [(0, 0)]).T
    labels = np.zeros(len(starts), np.intp)
    for kind, start, end in spans:
        if kind in _LABELS:
            labels[(starts < end) & (ends > start)] = _LABELS.index(kind)
    return labels


def _labels_to_spans(text: str, labels: np.ndarray) -> Iterator[Span]:
    tokens = token_spans(text) if labels.any() else []
    for run in iter_equal_runs(labels[: len(tokens)]):
        kind = _LABELS[labels[run.start]]
        if kind and (
            match := _TRIMMED_SPAN.search(
                text, tokens[run.start][0], tokens[run.stop - 1][1]
            )
        ):
            yield Span(kind, *match.span())


@dataclass(frozen=True)
class Tagger:
    """PII tagger holding a trained CRF and its sorted vocabulary of attribute hashes.

    Raising ``min_confidence`` makes the model predict fewer, higher-confidence spans.
    """

    vocabulary: np.ndarray
    model: SkipChainCrf
    min_confidence: float = 0.5

    @classmethod
    def train(cls, examples: Iterable[Example]) -> Tagger:
        """Train on a few thousand short texts labelled with ``(kind, start, end)`` spans."""
        batches = list(batched(examples, _EXAMPLES_PER_BATCH))
        tokens = [Tokens.of([text for text, _ in batch]) for batch in batches]
        batch_attributes = np.concatenate(
            [np.unique(batch.attributes) for batch in tokens]
        )
        attributes, n_batches = np.unique(batch_attributes, return_counts=True)
        vocabulary = attributes[n_batches >= min(_MIN_BATCHES, len(batches))]
        labels = [
            np.concatenate([_spans_to_labels(*example) for example in b])
            for b in batches
        ]
        graphs = [
            (t.graph(vocabulary), targets)
            for t, targets in zip(tokens, labels, strict=True)
        ]
        return cls(
            vocabulary, SkipChainCrf.fit(graphs, len(_LABELS), len(vocabulary) + 1)
        )

    def _labels(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Predict token labels for each text, splitting very long texts into sections."""
        sections = [
            (i, section)
            for i, text in enumerate(texts)
            for section in _split_sections(text)
        ]
        labels_by_text = [[] for _ in texts]
        for batch in runs([len(section) for _, section in sections], _GRAPH_CHARS):
            tokens = Tokens.of([section for _, section in sections[batch]])
            labels = self.model.best_labels(
                tokens.graph(self.vocabulary), self.min_confidence
            )
            for (text_idx, _), token_slice in zip(
                sections[batch], iter_equal_runs(tokens.owners), strict=True
            ):
                labels_by_text[text_idx].append(labels[token_slice])
        return list(map(np.concatenate, labels_by_text))

    def find(self, texts: Sequence[str]) -> Iterator[list[tuple[str, int, int, bool]]]:
        """Yield each text's ``(kind, start, end, validated)`` spans, sorted by kind, then start."""
        for text, labels in zip(texts, self._labels(texts), strict=True):
            spans, covered = [], np.zeros(len(text), bool)
            for span in find_validated_spans(text):
                spans.append((*span, True))
                covered[span.start : span.end] = True
            predicted = _labels_to_spans(text, labels)
            spans += [
                (*span, False)
                for span in predicted
                if not covered[span.start : span.end].any()
            ]
            yield sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit_tagger(docs: DataFrame, n_examples: int = 1024, seed: int = 0) -> Tagger:
    """Train a tagger on synthetic PII inserted into corpus excerpts, with no manual labelling.

    At most ``n_examples`` short excerpts are sampled, based on a hash of the text. If the corpus
    has no text, training uses only a built-in paragraph.
    """
    require_columns(docs, "text")
    hashed_docs = docs.select(
        text_or_empty().alias("text"),
        xxhash64(text_or_empty(), lit(seed)).alias("draw"),
    )
    start_expr = f"1 + pmod(draw >> 32, greatest(length(text) - {_EXCERPT_CHARS}, 1))"
    excerpts = (
        hashed_docs.filter(
            f"pmod(draw, {docs.count() // n_examples + 1}) = 0 AND text != ''"
        )
        .selectExpr(
            "draw",
            f"make_valid_utf8(substring(text, {start_expr}, {_EXCERPT_CHARS})) AS part",
        )
        .distinct()
        .orderBy("draw")
        .take(n_examples)
    )
    return Tagger.train(
        generate_examples([row.part for row in excerpts], n_examples, seed)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``personal_data`` column of code point spans, sorted in ``KINDS`` order, then by start.

    A span is ``validated`` if a pattern matched it. Validated spans of different kinds may overlap;
    predicted spans never overlap any other span. Null or empty text has no spans.
    """
    require_columns(docs, "text")

    def tag_batch(texts: pa.Array) -> Columns:
        return [list(tagger.find(decoded(texts)))]

    schema = "personal_data array<struct<kind: string, start: long, end: long, validated: boolean>>"
    return add_columns(docs, text_or_empty().cast("binary"), tag_batch, schema)


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, preserving nulls.

    Overlapping spans share the first span's placeholder. All other characters are unchanged.
    """
    require_columns(docs, "text")

    def redact_batch(encoded: pa.Array) -> Columns:
        texts = decoded(encoded)
        masked = list(map(_mask_spans, texts, tagger.find(texts)))
        return [pa.array(masked, mask=np.array(encoded.is_null()))]

    return add_columns(
        docs, col("text").cast("string").cast("binary"), redact_batch, "text string"
    )
