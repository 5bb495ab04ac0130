"""Tests for the report jobs on Parquet inputs and the pipeline from documents to token IDs."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from html import unescape
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from newsvane.llm import jobs, statements
from newsvane.llm.bpe import Tokenizer
from newsvane.storage.scratch import materialize
from tests.llm import corpora
from tests.support import collect_tuples

CLEAN_TEXTS = [
    " ".join(corpora.generate_words(Random(seed), 120)) for seed in range(40)
]
QUESTION = " ".join(corpora.generate_words(Random(100), 12))
# The email address is synthetic test data.
INJECTED_DOCS = {
    50: CLEAN_TEXTS[0],
    51: f"{CLEAN_TEXTS[1]} kalo",
    52: "Which quick brown foxes jumped by the wharf?",
    53: None,
    54: f"{CLEAN_TEXTS[2][:99]} {QUESTION}",
    55: f"ka@lo.example {CLEAN_TEXTS[3][:200]} {CLEAN_TEXTS[4][:200]} {CLEAN_TEXTS[5][:200]} {CLEAN_TEXTS[6][:200]}",
    56: "GNU General Public License v3, MIT license",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "aa" if doc_id < 50 else None,
            "source": "s",
            "n_chars": 0,
        }
        for doc_id, text in [*enumerate(CLEAN_TEXTS), *INJECTED_DOCS.items()]
    ]
    pq.write_table(pa.Table.from_pylist(rows), path / "documents.parquet")
    items = pa.table({"item_id": [9, 10], "text": [QUESTION] * 2})
    pq.write_table(items, path / "benchmark.parquet")
    return str(path)


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _index_by_id(df):
    return {row[0]: row[1:] for row in collect_tuples(df)}


def test_read_input_repartitions_single_file_but_not_multiple_files(
    spark, folder, tmp_path
):
    docs_df = jobs.read_input(spark, folder, "documents")
    partition_ids = {
        partition_id
        for partition_id, _ in docs_df.selectExpr(
            "spark_partition_id()", "text"
        ).collect()
    }
    assert len(partition_ids) == min(
        parallelism := spark.sparkContext.defaultParallelism, docs_df.count()
    )
    partitioned_df = spark.range(0, parallelism, 1, parallelism).selectExpr(
        "id AS doc_id", "'ka lo' AS text"
    )
    partitioned_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.read_input(spark, str(tmp_path), "documents").sameSemantics(expected_df)


def test_each_stage_filters_or_transforms_expected_rows(spark, folder, tmp_path):
    result_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    expected_dtypes = jobs.read_input(spark, folder, "documents").dtypes
    remaining_ids = {*range(40), *INJECTED_DOCS}
    removed_ids_by_stage = [{52, 53, 56}, {50, 51}, {54}, set()]
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        stage_df = spark.read.parquet(str(tmp_path / name))
        remaining_ids = remaining_ids - removed_ids
        assert stage_df.dtypes == expected_dtypes and sorted(
            _index_by_id(stage_df)
        ) == sorted(remaining_ids)
    token_ids, n_chars = _index_by_id(
        result_df.select("doc_id", "token_ids", "n_chars")
    )[55]
    redacted = INJECTED_DOCS[55].replace("ka@lo.example", "<EMAIL>")
    assert Tokenizer().decode(
        np.array(token_ids)
    ) == redacted.encode() and n_chars == len(redacted)


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [7, 11, 12, 12, 12], strict=True)),
    ids=list(dict(corpus_pipeline.STAGES)),
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, stage, n_kept
):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = corpora.create_df_with_conflicting_columns(
        spark, schema, [(*row, *[None] * 3) for row in corpora.EDGE_CASE_ROWS]
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    output_rows = collect_tuples(result_df.toArrow().select(docs_df.columns))
    assert len(output_rows) == n_kept and set(output_rows) <= set(
        collect_tuples(docs_df)
    )
    assert collect_tuples(stage(spark, materialize(docs_df.limit(0)), folder)) == []


def test_reports_on_injected_documents(spark, folder):
    licenses_by_id = _index_by_id(jobs.license_report(spark, folder))
    assert licenses_by_id[56] == (7, 2, 1, 5, "gpl,mit", "gpl,gpl-3.0,mit", 0.7)
    assert licenses_by_id[53] == (0, 0, None, None, "", "", 0.0)
    assert _index_by_id(jobs.benchmark_overlap(spark, folder))[54][1:5] == (
        12,
        2,
        _digest("10,9"),
        True,
    )
    pii_by_id = _index_by_id(jobs.personal_data_report(spark, folder))
    assert pii_by_id[55] == (1, 0, 0, 0, _digest("email:0:13"), "email:0:13")
    assert pii_by_id[53] == (0, 0, 0, 0, _digest(""), "")
    assert _index_by_id(jobs.repeated_passages(spark, folder))[51] == (
        121,
        120,
        _digest("kalo"),
    )
    assert _index_by_id(jobs.document_groups(spark, folder))[51] == (117, 1)
    token_ids = Tokenizer().encode(CLEAN_TEXTS[0])
    expected = (
        len(token_ids),
        sha256(token_ids.tobytes()).hexdigest(),
        _digest(CLEAN_TEXTS[0]),
    )
    assert _index_by_id(jobs.token_round_trip(spark, folder))[0] == expected


def test_held_out_language_accuracy_on_sample_documents(spark, small_dir):
    labels_by_id = _index_by_id(
        jobs.read_input(spark, small_dir, "documents").select("doc_id", "lang")
    )
    rows = jobs.document_languages(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                (row.lang_pred,) == labels_by_id[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.9
    )
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_likelihoods_on_sample_documents(spark, small_dir):
    result_pdf = jobs.document_likelihoods(spark, small_dir).toPandas()
    assert (
        result_pdf.train_tokens == result_pdf.n_tokens[~result_pdf.held_out].sum()
    ).all()
    assert (result_pdf.score < 0).all() and result_pdf.bits_per_byte[
        result_pdf.held_out
    ].median() < 3


def test_extracts_articles_from_sample_pages(spark, small_dir):
    pages = _index_by_id(jobs.read_input(spark, small_dir, "pages"))
    texts = _index_by_id(jobs.page_texts(spark, small_dir))
    assert texts.keys() == pages.keys()
    for page_id, (url, html) in pages.items():
        blocks = re.split(
            "<p>", html.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>?", "", block)).split())
            for block in blocks
        )
        article = "\n".join(filter(None, lines))
        assert texts[page_id] == (url, article, len(article))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES),
        (jobs.embedding_groups, statements.EMBEDDING_GROUPS),
        (jobs.document_groups, statements.DOCUMENT_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql_on_sample_tables(spark, small_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    result = job(spark, small_dir).select(*expected.column_names).toArrow()
    assert result.schema.types == expected.schema.types
    corpora.assert_rows_equal_unordered(result, expected)
