"""Title sentiment scoring with a user-supplied pretrained transformer."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from newsvane.errors import MissingInputError
from newsvane.operators.tone import MODEL_INPUT_TOKENS, decode_logits
from newsvane.storage import filesystem
from newsvane.storage.scratch import scratch_dir

Classifier = Callable[[np.ndarray], np.ndarray]

_MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
_TITLES_PER_CALL = 1024
_TITLES_PER_PASS = 32


class TransformerSentimentModel:
    """Adds class probabilities and ``finbert_sentiment`` from any batch classifier.

    ``make_predict_fn`` runs once per Python worker and returns a function that maps an array of
    titles to a matrix of logits, with one column per entry of ``classes``. Inference is expensive,
    so wrap the model in ``DistinctTitleScorer`` unless the titles are already deduplicated.
    """

    def __init__(
        self, make_predict_fn: Callable[[], Classifier], classes: Sequence[str]
    ) -> None:
        self.classes = tuple(classes)
        self._logits = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(DoubleType()),
            batch_size=_TITLES_PER_CALL,
        )

    @classmethod
    def from_onnx(
        cls, spark: SparkSession, model_dir: str
    ) -> TransformerSentimentModel:
        """A sequence classifier exported as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

        The folder may lie anywhere that Spark can read; the files are shipped to the executors.
        The class names and their order are the model's own ``id2label``.
        """
        paths = [f"{model_dir}/{name}" for name in _MODEL_FILES]
        missing = [path for path in paths if not filesystem.exists(spark, path)]
        if missing:
            raise MissingInputError(f"model files not found: {missing}")
        labels = json.loads(filesystem.read_text(spark, paths[-1]))["id2label"]
        classes = [labels[str(i)].lower() for i in range(len(labels))]
        file_names = [_distribute_file(spark, path) for path in paths[:-1]]
        return cls(
            lambda: _load_onnx_classifier(*map(SparkFiles.get, file_names)), classes
        )

    def add_scores(self, df: DataFrame) -> DataFrame:
        """See ``TitleScorer``."""
        scored = df.withColumn("_logits", self._logits("title"))
        return decode_logits(scored, "_logits", self.classes)


def _distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a file to all executors under a unique name to avoid collisions between models."""
    name = f"{uuid.uuid4().hex}-{path.rpartition('/')[2]}"
    spark.sparkContext.addFile(
        filesystem.copy_file(spark, path, f"{scratch_dir(spark)}/{name}")
    )
    return name


def _load_onnx_classifier(model_path: str, tokenizer_path: str) -> Classifier:
    # Import lazily: these optional dependencies are only needed on the executors.
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_path, options, ["CPUExecutionProvider"]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.enable_truncation(MODEL_INPUT_TOKENS)
    tokenizer.no_padding()
    fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def forward(encodings: list) -> np.ndarray:
        max_length = max(1, *map(len, encodings))
        for encoding in encodings:
            encoding.pad(max_length)
        input_feed = {
            spec.name: np.array(
                [getattr(e, fields[spec.name]) for e in encodings], np.int64
            )
            for spec in session.get_inputs()
        }
        return session.run(None, input_feed)[0]

    def classify(titles: np.ndarray) -> np.ndarray:
        # Batch titles by token length so one long title does not force padding on all the others.
        encodings = tokenizer.encode_batch(titles.tolist())
        order = np.argsort([len(encoding) for encoding in encodings], kind="stable")
        batches = np.split(order, range(_TITLES_PER_PASS, len(order), _TITLES_PER_PASS))
        logits = np.concatenate(
            [forward([encodings[i] for i in batch]) for batch in batches]
        )
        return logits[np.argsort(order)].astype(np.float64)

    return classify
