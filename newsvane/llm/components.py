"""Find connected components and label each with its smallest id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from newsvane.llm.words import rebatch_arrays
from newsvane.operators.components import connected_components
from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize

EDGES_PER_TASK = 1 << 20


def find_local_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node index in its connected component."""
    labels = np.arange(size)
    while (unmerged := labels[src] != labels[dst]).any():
        endpoint_labels = labels[src[unmerged]], labels[dst[unmerged]]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a smaller one by ``(node, parent)`` edges.

    Each task first contracts batches of ``EDGES_PER_TASK`` edges into star graphs. This cheap local
    pass reduces the iterations needed by the distributed algorithm that merges the stars.
    """
    batch_size = EDGES_PER_TASK

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in rebatch_arrays(
            (np.column_stack(batch.columns) for batch in batches), batch_size
        ):
            nodes, endpoints = np.unique(edges, return_inverse=True)
            roots = nodes[
                find_local_components(len(nodes), *endpoints.reshape(-1, 2).T)
            ]
            yield pa.record_batch(
                {"node": nodes[roots < nodes], "parent": roots[roots < nodes]}
            )

    edges_df = materialize(edges_df.select("node", "parent"))
    stars_df = edges_df.coalesce(edges_df.count() // batch_size + 1).mapInArrow(
        contract_edges, edges_df.schema
    )
    return connected_components(stars_df)


def with_roots(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. A node missing from ``roots_df`` is its own root."""
    return rows.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` per root. Expects one row per ``node``."""
    with_roots_df = materialize(with_roots(nodes_df, roots_df))
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return join_salted(with_roots_df, component_ids_df, "root").drop("root")
