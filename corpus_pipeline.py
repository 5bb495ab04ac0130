"""Pipeline that converts raw documents into training-ready token ids.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Stage output is written to Parquet and read back, so no stage is recomputed.

Every stage preserves extra columns regardless of name and returns empty output for empty input.
Null text is treated as empty, so the first stage drops it. Rows without ``lang`` are classified
but excluded from training, null ids sort last, and the second stage deduplicates identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from newsvane.functions.columns import quoted
from newsvane.llm import bpe, decontamination, jaccard, language, pii
from newsvane.llm.jobs import read_input
from newsvane.storage.scratch import output_dir
from newsvane.storage.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang``; drop documents with no match or no letters."""
    return language.drop_rejected(docs, language.fit_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``; rows without PII are unchanged."""
    redacted_df = pii.redact(
        docs.select(struct("*").alias("old"), "text"), pii.fit_tagger(docs)
    )
    overrides = {
        "text": "text",
        "n_chars": "if(text <> old.text, length(text), old.n_chars) n_chars",
    }
    return redacted_df.selectExpr(
        *(overrides.get(name, f"old.{quoted(name)}") for name in docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; fail if the ids do not decode to the original text."""
    return bpe.encode_texts(docs, bpe.Tokenizer(), verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each stage's table to ``out_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    output_root = output_dir(spark, out_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
