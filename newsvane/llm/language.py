"""Language identification using interpolated Kneser-Ney character models.

Spark counts the character n-grams of each language and converts the counts to weights. Each model
consists of two sorted hash arrays and their weights, small enough to ship to every task, so
scoring requires no shuffle. Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing
Techniques for Language Modeling" (1998).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from newsvane.llm.batches import (
    CHUNK_BYTES,
    Columns,
    add_columns,
    decoded,
    map_chunks,
    runs,
)
from newsvane.llm.documents import text_or_empty
from newsvane.llm.words import extend_hash, hash_ngrams, look_up, translate_code_points
from newsvane.operators.relational import require_columns
from newsvane.session import shuffle_partitions
from newsvane.storage.scratch import cached

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_CALIBRATION_DOCS = 20_000

_SPACE = ord(" ")
# The lowest order is interpolated with a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16
# One in this many sampled documents is held out for calibration.
_CALIBRATION_FOLDS = 4
# Assumed extra bits per symbol for foreign text when there are no other languages to compare with.
_FOREIGN_EXTRA_BITS = 4.0
_SHARPNESS_CHOICES = np.geomspace(0.05, 2.0, 17)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for fitting language models.

    ``docs_per_language`` is the target sample size: each language's distinct texts are sampled by
    hash at the corresponding rate. ``max_grams`` caps the number of highest-order n-grams across
    all models. Above it, the largest models prune their rarest n-grams and back off to the lower
    orders, which are always estimated from the full counts. ``false_rejections`` is the allowed
    false rejection rate per language.
    """

    order: int = 4
    discount: float = 0.75
    docs_per_language: int = 2000
    max_grams: int = 2_000_000
    false_rejections: float = 0.001


def _normalize_char(character: str) -> str:
    """Lowercase a letter or mark, and replace any other character with a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _extract_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, each symbol's n-gram index, and each text's symbol count.

    N-grams are rows of code points. A text's symbols are the characters of its lowercased words,
    with one space after each word.
    """
    padding = " " * (order - 1)
    codes = translate_code_points(
        "".join(f"{padding}{text} " for text in texts), _normalize_char
    )
    is_scored = codes != _SPACE
    is_scored[1:] |= is_scored[:-1].copy()
    starts = np.cumsum([0, *(len(text) + order for text in texts[:-1])])
    keep_mask = is_scored.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    codes = codes[keep_mask]
    offsets = np.flatnonzero(is_scored[keep_mask]) - (order - 1)

    ngram_ids, unique_hashes = pd.factorize(
        hash_ngrams(codes, order)[offsets], size_hint=1 << 15
    )
    unique_offsets = np.empty(len(unique_hashes), np.int64)
    unique_offsets[ngram_ids] = offsets
    lengths = np.add.reduceat(is_scored, starts, dtype=np.int64)
    return codes[unique_offsets[:, None] + np.arange(order)], ngram_ids, lengths


def _batch_texts(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield size-bounded batches of (source text indices, chunks), splitting very long texts."""
    offsets = [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(0, len(text), CHUNK_BYTES)
    ]
    for run in runs(
        [min(len(texts[i]) - pos, CHUNK_BYTES) for i, pos in offsets], 2 * CHUNK_BYTES
    ):
        text_ids = np.array([i for i, _ in offsets[run]])
        yield text_ids, [texts[i][pos : pos + CHUNK_BYTES] for i, pos in offsets[run]]


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(codes), np.int64)
    for column in codes.T:
        hashes = extend_hash(hashes, column)
    return hashes


def _build_hashed_weights(
    ngrams: pa.ChunkedArray, weights: pa.ChunkedArray, order: int
) -> tuple[np.ndarray, ...]:
    joined = "".join(ngram.rjust(order, "\0") for ngram in ngrams.to_pylist())
    codes = np.frombuffer(joined.encode("utf-32-le"), np.int32).reshape(-1, order)
    hashes, first_indices = np.unique(_hash_rows(codes), return_index=True)
    return hashes, weights.to_numpy()[first_indices]


@dataclass(frozen=True)
class CharacterModels:
    """Per-language character n-gram models, stored as sorted hashes and their weights.

    ``shares`` holds discounted n-gram probabilities and ``leftovers`` context backoff weights.
    """

    order: int
    languages: list[str]
    shares: list[tuple[np.ndarray, ...]]
    leftovers: list[tuple[np.ndarray, ...]]

    @classmethod
    def from_weights(cls, weights: pa.Table, order: int) -> CharacterModels:
        """Build the models from the output of ``kneser_ney_weights``."""
        languages = sorted(weights["lang"].unique().to_pylist())
        tables = [
            weights.filter(pc.field("lang") == language) for language in languages
        ]
        probs = [
            _build_hashed_weights(table["gram"], table["share"], order)
            for table in tables
        ]
        backoffs = [
            _build_hashed_weights(table["context"], table["leftover"], order)
            for table in tables
        ]
        return cls(order, languages, probs, backoffs)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``-log2 P(last character | context)`` for each language and n-gram."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / _ALPHABET_SIZE)
        for start in reversed(range(self.order)):
            suffixes, suffix_ids = np.unique(
                _hash_rows(ngrams[:, start:]), return_inverse=True
            )
            contexts, context_ids = np.unique(
                _hash_rows(ngrams[:, start:-1]), return_inverse=True
            )
            for prob, discounted, backoffs in zip(
                probs, self.shares, self.leftovers, strict=True
            ):
                prob *= look_up(*backoffs, contexts, 1.0)[context_ids]
                prob += look_up(*discounted, suffixes, 0.0)[suffix_ids]
        return -np.log2(probs)

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per language (bits per symbol) and its symbol count."""
        totals = np.zeros((len(self.languages), len(texts)))
        n_symbols = np.zeros(len(texts))
        for text_ids, chunks in _batch_texts(texts):
            ngrams, ngram_ids, lengths = _extract_ngrams(chunks, self.order)
            text_ids = text_ids[lengths > 0]
            lengths = lengths[lengths > 0]
            np.add.at(n_symbols, text_ids, lengths)
            for total, bits in zip(totals, self.bits(ngrams), strict=True):
                np.add.at(
                    total,
                    text_ids,
                    np.add.reduceat(bits[ngram_ids], np.cumsum(lengths) - lengths),
                )
        return (totals / np.maximum(n_symbols, 1)).T, n_symbols


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with their cross-entropy rejection thresholds and a confidence scale."""

    models: CharacterModels
    limits: np.ndarray
    sharpness: float


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams as ``(trial, lang, gram, n)``. Trial counts exclude held-out documents."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for (lang, is_holdout), docs in batch.to_pandas().groupby(
                ["lang", "held_back"]
            ):
                for _, chunks in _batch_texts(decoded(pa.array(docs.text))):
                    ngrams, ngram_ids, _ = _extract_ngrams(chunks, order)
                    key_columns = [
                        [value] * len(ngrams) for value in (lang, bool(is_holdout))
                    ]
                    yield *key_columns, ngrams.view(f"U{order}").ravel(), np.bincount(
                        ngram_ids
                    )

    counts = map_chunks(
        sample_df, count_batches, "lang string, held_back boolean, gram string, n long"
    )
    trial = expr("explode(if(held_back, array(false), array(false, true))) AS trial")
    return (
        counts.select("*", trial)
        .groupBy("trial", "lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def kneser_ney_weights(counts: DataFrame, order: int, discount: float) -> DataFrame:
    """Compute ``gram, share, context, leftover`` for all orders from highest-order counts ``n``.

    A character's probability is ``share + leftover * P(character | shorter context)``. Lower
    orders use continuation counts: the number of distinct characters that precede the n-gram. Any
    other columns of ``counts`` form the model key, and each row retains its count ``n``.
    """
    model_keys = [name for name in counts.columns if name not in ("gram", "n")]
    lower_orders = (
        counts.select("*", explode(lit(list(range(1, order)))).alias("width"))
        .groupBy(*model_keys, expr("right(gram, width) AS ending"))
        .agg(expr("count(DISTINCT right(gram, width + 1)) AS n"))
        .withColumnRenamed("ending", "gram")
    )
    ngrams = counts.unionByName(lower_orders).selectExpr(
        "*", "left(gram, length(gram) - 1) AS context"
    )
    context_window = Window.partitionBy(*model_keys, "context")
    total = F.sum("n").over(context_window)
    n_successors = count("*").over(context_window)
    weights = {
        "share": (col("n") - discount) / total,
        "leftover": discount * n_successors / total,
    }
    return ngrams.withColumns(weights)


def _compute_ngram_quota(counts: DataFrame, ngram_budget: int) -> int | None:
    """Return the maximum number of n-grams per model, or None if all fit within the budget.

    Budget unused by the smaller models is split evenly among the larger ones.
    """
    sizes = sorted(
        row["count"] for row in counts.groupBy("trial", "lang").count().collect()
    )
    for i, size in enumerate(sizes):
        if size > (quota := ngram_budget // (len(sizes) - i)):
            return quota
        ngram_budget -= size
    return None


def _prune_ngrams(weights: DataFrame, order: int, quota: int) -> DataFrame:
    """Keep each model's ``quota`` most frequent highest-order n-grams and all lower-order ones.

    Pruned probability mass is added to the context's backoff weight so probabilities sum to 1.
    """
    window = Window.partitionBy("trial", "lang", length("gram")).orderBy(
        desc("n"), "gram"
    )
    is_kept = (length("gram") < order) | (row_number().over(window) <= quota)
    pruned_mass = expr(
        "sum(if(kept, 0, share)) OVER (PARTITION BY trial, lang, context)"
    )
    flagged_df = weights.withColumn("kept", is_kept).withColumn(
        "leftover", col("leftover") + pruned_mass
    )
    return flagged_df.where("kept").drop("kept")


def _sample_per_language(docs: DataFrame, docs_per_language: int) -> DataFrame:
    docs = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    n_texts = count_distinct(xxhash64("text"))
    sizes = docs.groupBy("lang").agg(n_texts).take(MAX_LANGUAGES + 1)
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    rates = create_map(
        *(lit(v) for lang, n in sizes for v in (lang, docs_per_language / n))
    )
    hash_fraction = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    return (
        docs.where(hash_fraction < rates.cast("map<string, double>")[col("lang")])
        .distinct()
        .repartition(shuffle_partitions(docs.sparkSession), "text")
        .withColumn("held_back", pmod(F.hash("text"), lit(_CALIBRATION_FOLDS)) == 0)
    )


def _compute_confidences(
    entropies: np.ndarray, n_symbols: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return softmax language probabilities, scaling logits by the square root of text length."""
    gaps = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp(-sharpness * np.sqrt(n_symbols)[:, None] * gaps)
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrate(
    models: CharacterModels, holdout_df: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return per-language rejection thresholds and the sharpness that minimizes log loss.

    Each threshold rejects at most ``false_rejection_rate`` of the language's held-out documents.
    Because that quantile is unreliable for small samples, the threshold is at least the midpoint
    between the median cross-entropies of in-language and foreign documents.
    """

    def score_batch(texts: pa.Array) -> Columns:
        entropies, n_symbols = models.cross_entropies(decoded(texts))
        return list(entropies), n_symbols

    known_lang_df = holdout_df.where(col("lang").isin(models.languages))
    scored_pdf = (
        add_columns(
            known_lang_df,
            col("text").cast("binary"),
            score_batch,
            "bits array<double>, n double",
        )
        .where("n > 0")
        .select("lang", "bits", "n", xxhash64("text", "lang").alias("draw"))
        .orderBy("draw")
        .limit(MAX_CALIBRATION_DOCS)
        .toArrow()
        .to_pandas()
    )
    if scored_pdf.empty:
        return {}, 1.0
    entropies = np.stack(scored_pdf.bits)
    n_symbols = scored_pdf.n.to_numpy()
    labels = scored_pdf.lang.map(models.languages.index).to_numpy()
    thresholds = {}
    for label in np.unique(labels):
        in_lang = entropies[labels == label, label]
        foreign = entropies[labels != label, label]
        gap = (
            np.median(foreign) - np.median(in_lang)
            if len(foreign)
            else _FOREIGN_EXTRA_BITS
        )
        tail_quantile = np.quantile(in_lang, 1 - false_rejection_rate, method="higher")
        thresholds[models.languages[label]] = max(
            tail_quantile, np.median(in_lang) + gap / 2
        )

    def log_loss(sharpness: float) -> float:
        label_probs = _compute_confidences(entropies, n_symbols, sharpness)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-6).mean()

    return thresholds, float(min(_SHARPNESS_CHOICES, key=log_loss))


def fit_identifier(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit an identifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    A language with too few documents for a holdout set gets an infinite rejection threshold.
    """
    require_columns(labelled_df, "text", "lang")
    order = settings.order
    with (
        cached(
            _sample_per_language(labelled_df, settings.docs_per_language)
        ) as sample_df,
        cached(_count_ngrams(sample_df, order)) as counts,
    ):
        weights = kneser_ney_weights(counts, order, settings.discount)
        if (quota := _compute_ngram_quota(counts, settings.max_grams)) is not None:
            weights = _prune_ngrams(weights, order, quota)
        weights = weights.drop("n").toArrow()
        trial_models = CharacterModels.from_weights(
            weights.filter(pc.field("trial")), order
        )
        thresholds, sharpness = _calibrate(
            trial_models, sample_df.where("held_back"), settings.false_rejections
        )
    models = CharacterModels.from_weights(weights.filter(~pc.field("trial")), order)
    thresholds = np.array(
        [thresholds.get(language, np.inf) for language in models.languages]
    )
    return LanguageIdentifier(models, thresholds, sharpness)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits per symbol, ``score`` and ``rejected``.

    ``lang_pred`` is the language with the lowest cross-entropy, with ties broken by name, and
    ``score`` is its calibrated probability. A text that exceeds that language's threshold is
    ``rejected`` and scores 0. A text that is null or has no letters is ``und`` and rejected. If
    no language was fitted, all texts are ``und``, and only those without letters are rejected.
    """
    require_columns(docs, "text")
    models = identifier.models

    def identify_batch(encoded: pa.Array) -> Columns:
        texts = decoded(encoded)
        no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
        if not models.languages:
            return (
                [UNDETERMINED] * len(texts),
                [None] * len(texts),
                np.zeros(len(texts)),
                no_letters,
            )
        entropies, n_symbols = models.cross_entropies(texts)
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        rejected = no_letters | (min_entropies > identifier.limits[best_indices])
        scores = (
            _compute_confidences(entropies, n_symbols, identifier.sharpness).max(axis=1)
            * ~rejected
        )
        predictions = np.where(
            no_letters, UNDETERMINED, np.array(models.languages, object)[best_indices]
        )
        return predictions, pa.array(min_entropies, mask=no_letters), scores, rejected

    schema = "lang_pred string, cross_entropy double, score double, rejected boolean"
    return add_columns(docs, text_or_empty().cast("binary"), identify_batch, schema)


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows rejected by ``identify_languages``, preserving the input schema."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    return (
        identify_languages(nested_df, identifier).where("NOT rejected").select("row.*")
    )
