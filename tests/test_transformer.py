"""Tests for ONNX inference, using a synthetic model whose logits are weighted token counts."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest

from newsvane.errors import MissingInputError
from newsvane.models.transformer import TransformerSentimentModel
from newsvane.operators.scoring import DistinctTitleScorer, score_titles
from newsvane.plans import runs
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    sql_result,
    table,
    collect_tuples,
)

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

CLASSES = ("Positive", "Negative", "Neutral")
# Every padded title would be classified as negative if the attention mask were ignored.
LOGITS = {
    "[pad]": [0, 99, 0],
    "[other]": [0, 0, 0.001],
    "good": [1, 0, 0],
    "bad": [0, 1.5, 0],
}


def _encode_protobuf_field(field_number, value):
    """Encode a protobuf field. All numbers and lengths used here are below 2 ** 14."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    return (
        bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7]) + value
    )


def _build_onnx_model():
    def encode_node(op_type, inputs, output, attribute=b""):
        io_fields = b"".join(
            _encode_protobuf_field(1, name) for name in inputs
        ) + _encode_protobuf_field(2, output)
        return _encode_protobuf_field(
            1,
            io_fields
            + _encode_protobuf_field(4, op_type)
            + (attribute and _encode_protobuf_field(5, attribute)),
        )

    def encode_value_info(field_number, name, element_type):
        return _encode_protobuf_field(
            field_number,
            _encode_protobuf_field(1, name)
            + _encode_protobuf_field(
                2, _encode_protobuf_field(1, _encode_protobuf_field(1, element_type))
            ),
        )

    weights = np.float32(list(LOGITS.values())).tobytes()
    shape = _encode_protobuf_field(1, 4) + _encode_protobuf_field(1, 3)
    int_attr_type = b"\xa0\x01\x02"
    string_attr_type = b"\xa0\x01\x03"
    equation = (
        _encode_protobuf_field(1, b"equation")
        + _encode_protobuf_field(4, b"bt,btc->bc")
        + string_attr_type
    )
    graph = (
        encode_node(b"Gather", [b"table", b"input_ids"], b"rows")
        + encode_node(
            b"Cast",
            [b"attention_mask"],
            b"mask",
            _encode_protobuf_field(1, b"to")
            + _encode_protobuf_field(3, 1)
            + int_attr_type,
        )
        + encode_node(b"Einsum", [b"mask", b"rows"], b"logits", equation)
        + _encode_protobuf_field(
            5,
            shape
            + _encode_protobuf_field(2, 1)
            + _encode_protobuf_field(8, b"table")
            + _encode_protobuf_field(9, weights),
        )
        + encode_value_info(11, b"input_ids", 7)
        + encode_value_info(11, b"attention_mask", 7)
        + encode_value_info(12, b"logits", 1)
    )
    return (
        _encode_protobuf_field(1, 8)
        + _encode_protobuf_field(7, graph)
        + _encode_protobuf_field(8, _encode_protobuf_field(2, 13))
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("model")
    word_level_model = tokenizers.models.WordLevel(
        {token: token_id for token_id, token in enumerate(LOGITS)}, unk_token="[other]"
    )
    tokenizer = tokenizers.Tokenizer(word_level_model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(export_dir / "tokenizer.json"))
    (export_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(CLASSES))})
    )
    (export_dir / "model.onnx").write_bytes(_build_onnx_model())
    return export_dir.as_uri()


def _expected_sentiment(title):
    logits = sum(
        (LOGITS.get(token, LOGITS["[other]"]) for token in title.split()[:512]),
        np.zeros(3),
    )
    return CLASSES[logits.argmax()].lower()


def test_truncation_padding_and_class_order(spark, model_dir):
    expected = {
        "good": "positive",
        "bad": "negative",
        "talks": "neutral",
        "talks " * 511 + "good": "positive",
        "talks " * 512 + "good": "neutral",
    }
    titles_df = table(spark, "title string", [(title,) for title in expected]).coalesce(
        1
    )
    scored_df = score_titles(
        titles_df, TransformerSentimentModel.from_onnx(spark, model_dir)
    )
    assert (
        dict(collect_tuples(scored_df.select("title", "finbert_sentiment"))) == expected
    )
    assert scored_df.where("title = 'good'").first().p_positive == pytest.approx(
        np.e / (np.e + 2)
    )


def test_duplicate_titles_are_classified_once(spark):
    n_classified = spark.sparkContext.accumulator(0)

    def classify(titles):
        n_classified.add(len(titles))
        return np.array([[len(title), 1.5] for title in titles], float)

    model = DistinctTitleScorer(
        TransformerSentimentModel(lambda: classify, ["long", "short"])
    )
    titles_df = spark.range(900).selectExpr("id", "repeat('a', int(id % 3)) AS title")
    counts_df = score_titles(titles_df, model).groupBy("finbert_sentiment").count()
    assert (
        dict(collect_tuples(counts_df)) == {"long": 300, "short": 600}
        and 0 < n_classified.value <= 3
    )


def test_replacing_model_in_completed_run_changes_only_sentiment(
    spark, awkward_dir, model_dir, tmp_path
):
    labeled_features = runs.resume_stopped_run(spark, awkward_dir, tmp_path)
    labeled_features = labeled_features.drop("finbert_sentiment").toArrow()
    original_headlines = spark.read.parquet(f"{tmp_path}/scored_headlines").toPandas()
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(MissingInputError, match="model.onnx"):
        runs.replace_tone_model(
            spark, awkward_dir, tmp_path, tone_model_dir=f"{tmp_path}/absent"
        )
    assert get_file_mtimes(tmp_path) == mtimes_before

    def build_expected_row(date, headlines):
        new_sentiments = headlines.title.map(_expected_sentiment)
        counts = [
            Counter(new_sentiments)[name]
            for name in ("negative", "neutral", "positive")
        ]
        old_sentiments = headlines.finbert_sentiment
        n_changed = int((new_sentiments != headlines.finbert_sentiment).sum())
        old_summary = float(headlines.vader_compound.mean()), old_sentiments.mode()[0]
        return (
            date,
            len(headlines),
            *old_summary,
            *counts,
            new_sentiments.mode()[0],
            n_changed,
        )

    report_df = runs.replace_tone_model(
        spark, awkward_dir, tmp_path, tone_model_dir=model_dir
    )
    assert len(original_headlines) == len(sql_result(awkward_dir, "ingest_news_feeds"))
    assert_same_rows(
        report_df,
        [build_expected_row(*group) for group in original_headlines.groupby("date")],
    )
    updated_df = spark.read.parquet(f"{tmp_path}/labeled_features")
    assert_same_rows(updated_df.drop("finbert_sentiment"), labeled_features)
    sentiment_df = updated_df.select("date", "finbert_sentiment").dropna()
    assert set(collect_tuples(sentiment_df)) <= set(
        collect_tuples(report_df.select("date", "new_tone"))
    )
    for ingested_table in ("headlines", "prices"):
        assert (
            get_file_mtimes(tmp_path / ingested_table).items() <= mtimes_before.items()
        )
