"""Random forests that are stored as tables and score rows on the executors.

MLlib's random forest stores a dense entry per symbol in every row and needs thousands of small jobs
to train deep trees, which rules out fully grown trees with many symbols. See ``groves`` for the
training algorithm used instead. Model size is bounded by the settings, regardless of data volume.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from newsvane.errors import MissingInputError, NotEnoughDataError
from newsvane.functions.columns import quoted
from newsvane.models.groves import (
    TREE_BATCH_SCHEMA,
    Variant,
    build_tree_batch_row,
    train_tree_batches,
)
from newsvane.models.trees import TreePredictor, serialize_trees, unpack
from newsvane.operators.features import INDICATOR_PREFIX, align_features
from newsvane.operators.prices import PANEL_KEY
from newsvane.operators.relational import require_columns
from newsvane.operators.splits import TrainingSet
from newsvane.session import shuffle_partitions
from newsvane.settings import ForestSettings
from newsvane.storage import filesystem
from newsvane.storage.scratch import materialize
from newsvane.storage.tables import write_table

# Broadcast threshold in tree nodes (about 40 MB serialized).
MAX_BROADCAST_NODES = 8_000_000

Scenarios = Mapping[str, Mapping[str, str]]

# Target node count per batch when batching a table of individual trees.
_NODES_PER_TREE_BATCH = 500_000
# Keep row groups small: each tree batch row is a few MB, and readers buffer a whole row group.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Rows per scoring task: the minimum that justifies the task overhead, and the approximate maximum.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 10_000, 250_000


@dataclass(frozen=True)
class PackedForest:
    """Serialized tree batches to broadcast. A worker deserializes them once for all its tasks."""

    groves: list[bytes]

    def p_up(
        self, rows: pa.RecordBatch, overrides: Mapping[str, str] | None = None
    ) -> np.ndarray:
        """Return the mean vote across all trees for each row."""
        votes = sum(predictor.votes(rows, overrides) for predictor in self._walkers)
        return votes / sum(predictor.n_trees for predictor in self._walkers)

    @cached_property
    def _walkers(self) -> list[TreePredictor]:
        return [TreePredictor(unpack(tree_batch)) for tree_batch in self.groves]


def repartition_for_scoring(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition rows evenly for scoring.

    A date range of a sorted table spans only a few files, which would otherwise limit parallelism.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_cores, n_rows // _MIN_TASK_ROWS + 1), n_rows // _MAX_TASK_ROWS)
    return rows.repartition(n_tasks, *PANEL_KEY)


@dataclass(frozen=True)
class Forest(ABC):
    """Base class for a persisted random forest.

    ``features`` lists the numeric features in order. ``tested`` has one row per ``feature`` used
    in a tree split, including symbol indicators.
    """

    features: tuple[str, ...]
    tested: DataFrame
    n_trees: int

    def score(
        self,
        rows: DataFrame,
        keep: Sequence[str] = (),
        scenarios: Scenarios | None = None,
    ) -> DataFrame:
        """Return ``date``, ``symbol``, the ``keep`` columns and the probability of a price rise.

        ``rows`` must be unique on ``date``, ``symbol`` and ``keep``. Null and missing features are
        treated as 0. ``scenarios`` maps each output column to its overrides, a mapping from feature
        name to a replacement column in ``rows``. By default, only ``p_up`` is computed.
        """
        require_columns(rows, *PANEL_KEY, *keep)
        scenarios, key_cols = scenarios or {"p_up": {}}, [*PANEL_KEY, *keep]
        override_cols = {
            column for scenario in scenarios.values() for column in scenario.values()
        }
        inputs = align_features(
            rows, self.features, [*key_cols, *sorted(override_cols)]
        )
        output_exprs = (f"double(NULL) AS {quoted(name)}" for name in scenarios)
        schema = inputs.selectExpr(*map(quoted, key_cols), *output_exprs).schema
        return self._score(inputs, scenarios, schema)

    @abstractmethod
    def _score(
        self, inputs: DataFrame, scenarios: Scenarios, schema: StructType
    ) -> DataFrame:
        """Implement ``score`` for inputs that already contain every feature column."""


@dataclass(frozen=True)
class BroadcastForest(Forest):
    """A forest small enough to broadcast, which scores rows without a shuffle."""

    fetch_groves: Callable[[], list[bytes]]

    def _score(
        self, inputs: DataFrame, scenarios: Scenarios, schema: StructType
    ) -> DataFrame:
        broadcast = self._broadcast
        key_cols = schema.names[: -len(scenarios)]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probs = [
                    broadcast.value.p_up(batch, overrides)
                    for overrides in scenarios.values()
                ]
                yield pa.record_batch(
                    [*batch.select(key_cols).columns, *probs], [*key_cols, *scenarios]
                )

        return inputs.mapInArrow(score_batches, schema)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.tested.sparkSession.sparkContext.broadcast(
            PackedForest(self.fetch_groves())
        )


@dataclass(frozen=True)
class PartitionedForest(Forest):
    """A forest too large to broadcast.

    Scoring cogroups each input shard with each tree batch, then averages the votes per row.
    """

    groves: DataFrame
    last_grove: int

    def _score(
        self, inputs: DataFrame, scenarios: Scenarios, schema: StructType
    ) -> DataFrame:
        key_cols = schema.names[: -len(scenarios)]
        n_shards = shuffle_partitions(inputs.sparkSession)

        def score_shard(rows: pa.Table, tree_batch: pa.Table) -> pa.Table:
            predictors = [
                TreePredictor(unpack(trees))
                for trees in tree_batch["trees"].to_pylist()
            ]
            partial_votes = rows.select(key_cols)
            for name, overrides in scenarios.items():
                votes = (
                    predictors[0].votes(rows, overrides)
                    if predictors
                    else [0.0] * len(rows)
                )
                partial_votes = partial_votes.append_column(
                    name, pa.array(votes, pa.float64())
                )
            return partial_votes

        row_copies = inputs.selectExpr(
            "*",
            f"explode(sequence(0L, {self.last_grove})) AS grove",
            f"pmod(xxhash64(date, symbol), {n_shards}) AS shard",
        )
        tree_copies = self.groves.selectExpr(
            "*", f"explode(sequence(0L, {n_shards - 1})) AS shard"
        )
        cogrouped = row_copies.groupBy("grove", "shard").cogroup(
            tree_copies.groupBy("grove", "shard")
        )
        probs = [(F.sum(quoted(name)) / self.n_trees).alias(name) for name in scenarios]
        return (
            cogrouped.applyInArrow(score_shard, schema)
            .groupBy(*map(quoted, key_cols))
            .agg(*probs)
        )


def forest_from_tree_batches(
    tree_batches: DataFrame,
    features: Sequence[str],
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> Forest:
    """Build a broadcast or partitioned forest, depending on size, from stored tree batches."""
    stats = tree_batches.selectExpr("sum(n_trees)", "sum(n_nodes)", "max(grove)")
    n_trees, n_nodes, max_batch_id = stats.first()
    base_args = (
        tuple(features),
        tree_batches.selectExpr("explode(features) feature").distinct(),
        n_trees,
    )
    if n_nodes > max_broadcast_nodes:
        return PartitionedForest(
            *base_args, tree_batches.select("grove", "trees"), max_batch_id
        )
    serialized = tree_batches.select("grove", "trees")
    return BroadcastForest(
        *base_args, lambda: serialized.toArrow().sort_by("grove")[1].to_pylist()
    )


def _batch_trees(
    trees: DataFrame, nodes_per_batch: int = _NODES_PER_TREE_BATCH
) -> DataFrame:
    def serialize_batch(key: tuple[pa.Scalar, ...], tree_batch: pa.Table) -> pa.Table:
        return pa.table(
            build_tree_batch_row(key[0].as_py(), _get_sorted_tree_nodes(tree_batch))
        )

    n_trees, n_nodes = trees.selectExpr("count(*)", "sum(size(nodes))").first()
    n_batches = min(n_trees, math.ceil(n_nodes / nodes_per_batch))
    batched = trees.selectExpr(
        "tree_id", "nodes", f"pmod(xxhash64(tree_id), {n_batches}) AS grove"
    )
    return batched.groupBy("grove").applyInArrow(serialize_batch, TREE_BATCH_SCHEMA)


def forest_from_table(
    trees: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> Forest:
    """Build a forest from a ``(tree_id, nodes)`` table, such as one exported by another tool."""
    require_columns(trees, "tree_id", "nodes")
    numeric_feature = f"if(startswith(feature, '{INDICATOR_PREFIX}'), NULL, feature)"
    nodes = trees.selectExpr("posexplode(nodes.feature) AS (place, feature)")
    agg_exprs = (
        f"sort_array(collect_set({numeric_feature}))",
        "count_if(place = 0)",
        "count(*)",
    )
    features, n_trees, n_nodes = nodes.selectExpr(*agg_exprs).first()
    if n_trees == 0:
        raise MissingInputError("the stored forest has no trees")
    if n_nodes > (nodes_per_batch := min(_NODES_PER_TREE_BATCH, max_broadcast_nodes)):
        tree_batches = materialize(_batch_trees(trees, nodes_per_batch))
        return forest_from_tree_batches(tree_batches, features, max_broadcast_nodes)
    base_args = tuple(features), nodes.select("feature").dropna().distinct(), n_trees
    return BroadcastForest(
        *base_args, lambda: [serialize_trees(_get_sorted_tree_nodes(trees.toArrow()))]
    )


def _save_forest(
    tree_batches: DataFrame, symbols: DataFrame, description: dict, path: str
) -> Forest:
    """Save and reload a forest. Metadata is written last so a partial write cannot be loaded."""
    spark = tree_batches.sparkSession
    tree_batches.write.options(**_PARQUET_OPTIONS).parquet(
        f"{path}/trees", mode="overwrite"
    )
    indicators = symbols.selectExpr(
        "symbol", f"'{INDICATOR_PREFIX}' || symbol AS feature_name"
    )
    write_table(indicators.distinct(), f"{path}/symbols")
    filesystem.write_text(
        spark, _get_metadata_path(path), json.dumps(description, indent=2)
    )
    return load_forest(spark, path)


def import_forest(trees: DataFrame, path: str) -> Forest:
    """Save a ``(tree_id, nodes)`` table in the model format and return the reloaded forest."""
    forest = forest_from_table(trees)
    indicators = forest.tested.filter(col("feature").startswith(INDICATOR_PREFIX))
    symbols = indicators.selectExpr(
        f"substring(feature, {len(INDICATOR_PREFIX) + 1}) AS symbol"
    )
    return _save_forest(
        _batch_trees(trees), symbols, {"features": forest.features}, path
    )


def train_forest(
    training: TrainingSet, path: str, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a forest on the training split, save it to ``path``, and return the reloaded model.

    Class weights are balanced. The settings, ordered feature names and training ``symbols`` are
    saved with the trees. The symbols are informational only: trees reference indicators by name.
    """
    if training.counts.n_rows == 0:
        raise NotEnoughDataError("there are no train rows")
    variants = {"model": Variant(training.features, settings)}
    tree_batches = train_tree_batches(
        training.train.withColumn("fit", lit(0)), [training.counts], variants
    )
    description = {
        "features": training.features,
        "settings": asdict(settings),
        "n_train": training.counts.n_rows,
    }
    return _save_forest(
        tree_batches.drop("fit", "variant"), training.train, description, path
    )


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load the forest saved at ``path`` by ``train_forest`` or ``import_forest``."""
    if not filesystem.exists(spark, _get_metadata_path(path)):
        raise MissingInputError(f"model not found: {path}")
    features = json.loads(filesystem.read_text(spark, _get_metadata_path(path)))[
        "features"
    ]
    return forest_from_tree_batches(
        spark.read.schema(TREE_BATCH_SCHEMA).parquet(f"{path}/trees"), features
    )


def _get_metadata_path(path: str) -> str:
    return f"{path}/trees/_model.json"


def _get_sorted_tree_nodes(trees: pa.Table) -> pa.ListArray:
    return trees.sort_by("tree_id")["nodes"].combine_chunks()
