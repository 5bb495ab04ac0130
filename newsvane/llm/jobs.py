"""Jobs that run the corpus operators on a directory of tables, reporting one row per input row.

Large outputs, such as token ids or cleaned text, are reported as SHA-256 digests so that runs can
be compared cheaply. The underlying operators return the full outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from newsvane.llm import (
    bpe,
    decontamination,
    embeddings,
    extraction,
    jaccard,
    language,
    licenses,
    pii,
    ppm,
    substrings,
    unigrams,
)
from newsvane.llm.documents import KEY_COLUMNS, join_results
from newsvane.storage import filesystem
from newsvane.storage.tables import read_table

_TEXT_TABLES = ("documents", "pages")
_MAX_REPARTITION_BYTES_PER_CORE = 16 << 20


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``embeddings`` table.

    A Parquet row group is read by a single task, and text costs far more to process than to
    shuffle, so a small text table with fewer files than cores is repartitioned across all cores.
    """
    path = f"{data_dir}/{table_name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = read_table(spark, path)
    if table_name in _TEXT_TABLES:
        n_files, n_bytes = filesystem.disk_usage(spark, path)
        if n_files < n_cores and n_bytes <= n_cores * _MAX_REPARTITION_BYTES_PER_CORE:
            return df.repartition(n_cores)
    return df


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _concat_sorted_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values.cast("array<string>"))), ",")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(4)
    )
    identifier = language.fit_identifier(docs.filter("NOT held_out"))
    return language.identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_main_text(read_input(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "cast(length(text) AS long) AS n_chars"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of explicit MIT, Apache or GNU mentions."""
    scanned = licenses.scan_licenses(read_input(spark, data_dir, "documents"))
    core_detections = F.filter("detections", lambda detection: detection.core)
    return scanned.select(
        "doc_id",
        "n_words",
        size(core_detections).cast("long").alias("n_base"),
        array_min(core_detections["start"]).alias("first_word"),
        array_max(core_detections["start"]).alias("last_word"),
        _concat_sorted_distinct(core_detections["label"]).alias("base_labels"),
        _concat_sorted_distinct(concat(core_detections["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_sorted_distinct(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
        "n_near_matches",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with unigram and byte-level PPM models, using a one-seventh holdout."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(7)
    )
    is_training = ~col("held_out")
    scores = unigrams.compute_unigram_scores(docs, is_training)
    scores = scores.join(ppm.compute_code_lengths(docs, is_training), KEY_COLUMNS)
    return join_results(docs, scores).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document and count the pattern-validated spans by kind."""
    docs = read_input(spark, data_dir, "documents")
    validated_spans = F.filter("personal_data", lambda span: span.validated)

    def count_validated(kind: str) -> Column:
        return size(F.filter(validated_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.find_personal_data(docs, pii.fit_tagger(docs)).select(
        "doc_id",
        *(
            count_validated(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(col("personal_data")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    cleaned = substrings.remove_repeats(read_input(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) kept_sha256"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode each document into byte-level BPE token ids and decode them back to text."""
    tokenizer = bpe.Tokenizer(rank_file)
    encoded = bpe.encode_texts(
        read_input(spark, data_dir, "documents"), tokenizer, packed=True
    )
    return bpe.decode_tokens(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.95 and mark each group's first as kept."""
    grouped = embeddings.group_similar_vectors(
        read_input(spark, data_dir, "embeddings")
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    grouped = jaccard.group_near_duplicates(read_input(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")
