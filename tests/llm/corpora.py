"""Small synthetic corpora and related test helpers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table, collect_tuples

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "text_hash",
    "node",
    "row",
    "host",
    "digest",
    "Score",
    "n_words",
    "_0",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n"),
    (9003, "123 456 !!!"),
    (9004, "Éa ÉA éa b\x00c \U0001f600 中文 ok"),
    (9005, "one row that comes twice"),
    (9005, "one row that comes twice"),
    (9006, "two texts under one id"),
    (9006, "and here is the other"),
    (None, "a text without an id"),
    (None, None),
    (-5, "word"),
]


def create_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``CONFLICTING_COLUMNS`` appended."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    extended_rows = [(*row, *CONFLICTING_COLUMNS[:-1], None) for row in rows]
    return table(spark, f"{schema}, {extra_ddl}", extended_rows).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` rows."""
    return create_df_with_conflicting_columns(spark, "doc_id long, text string", rows)


def assert_rows_equal_unordered(
    actual: DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match exactly, ignoring order."""
    actual, expected = (
        Counter(map(repr, collect_tuples(rows))) for rows in (actual, expected)
    )
    extra, missing = (
        [row[:80] for row in rows] for rows in (actual - expected, expected - actual)
    )
    assert actual == expected, f"extra: {extra[:5]}\nmissing: {missing[:5]}"


def generate_words(
    random: Random, n_words: int, syllables: str = "ka lo mi ne su ta re vo"
) -> list[str]:
    """Generate random words of one to three syllables."""
    choices = syllables.split()
    return [
        "".join(random.choices(choices, k=random.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(random: Random, words: Sequence[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random deletions, substitutions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = random.randrange(len(words))
        words[index : index + random.randint(0, 1)] = generate_words(
            random, random.randint(0, 1)
        )
    return words


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace and punctuation."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
