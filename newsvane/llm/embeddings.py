"""Group near-duplicate embeddings using LSH candidate search and exact cosine verification.

Identical vectors collapse into one weighted node. A node is indexed in one bucket per hash table
(``is_host``) and is a query in every bucket it probes (``is_visitor``). Buckets are first built
from node ids alone, so a vector is shuffled only to buckets where it has candidates. Large buckets
are compared in tiles, and each tile returns link counts and a spanning forest instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, monotonically_increasing_id, struct

from newsvane.llm.batches import Columns, add_columns, list_column, map_groups
from newsvane.llm.components import (
    find_connected_components,
    find_local_components,
    with_component_ids,
)
from newsvane.llm.cross_polytope import CrossPolytopeLSH
from newsvane.llm.documents import get_non_conflicting_columns
from newsvane.llm.joins import assign_tiles
from newsvane.operators.relational import require_columns
from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize

_VECTORS_PER_ROTATION = 1024
_IS_VALID_VECTOR_SQL = (
    "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) "
    "AND exists(embedding, x -> x != 0)"
)
# Null for invalid vectors. xxhash64 skips null elements, so vectors with nulls must be excluded.
_DIGEST_SQL = f"if({_IS_VALID_VECTOR_SQL}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL)"


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled losslessly so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _batch_by_dimension(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield from np.array_split(indices, len(indices) // _VECTORS_PER_ROTATION + 1)


def _build_vector_nodes(vectors: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Return each distinct vector with its ``node`` id, ``weight``, ``least_id`` and ``buckets``."""

    def hash_vectors(embeddings: pa.ListArray) -> Columns:
        buckets = np.empty((len(embeddings), lsh.n_tables, lsh.n_probes), np.int64)
        for indices in _batch_by_dimension(embeddings):
            buckets[indices] = lsh.buckets(_to_scaled_matrix(embeddings.take(indices)))
        return [list_column(buckets.reshape(len(embeddings), -1))]

    distinct = (
        vectors.selectExpr(f"{_DIGEST_SQL} AS digest", "vec_id", "embedding")
        .filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            expr("count(*) AS weight"),
            expr("min(vec_id) AS least_id"),
            expr("first(embedding) AS embedding"),
        )
    )
    hashed = add_columns(
        distinct, col("embedding"), hash_vectors, "buckets array<long>"
    )
    return materialize(hashed.withColumn("node", monotonically_increasing_id()))


def _assign_bucket_tiles(nodes: DataFrame, n_probes: int, block_size: int) -> DataFrame:
    """Split buckets into tiles, returning ``(tile, table, node, is_host, is_visitor)``.

    Only buckets with an indexed node and at least one other node are included.
    """
    probes = nodes.selectExpr(
        "node", "posexplode(buckets) AS (place, bucket)"
    ).selectExpr(
        "node",
        "bucket",
        f"place DIV {n_probes} AS table",
        f"place % {n_probes} = 0 AS at_home",
    )
    bucket_sizes = probes.groupBy("bucket").agg(
        expr("count_if(at_home) n_hosts"), expr("count(*) n")
    )
    block_counts = [ceil(col(name) / block_size) for name in ("n_hosts", "n")]
    return (
        join_salted(probes, bucket_sizes.filter("n_hosts > 0 AND n > 1"), "bucket")
        .selectExpr(
            "*", "explode(if(at_home, array(true, false), array(false))) AS hosts"
        )
        .select("*", assign_tiles("bucket", col("hosts"), *block_counts))
        .groupBy("tile", "table", "node")
        .agg(
            expr("bool_or(hosts) AS is_host"), expr("bool_or(NOT hosts) AS is_visitor")
        )
    )


def _deduplicate_pairs(
    is_similar: np.ndarray,
    query_buckets: np.ndarray,
    indexed_buckets: np.ndarray,
    query_is_smaller: np.ndarray,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar pairs to count in this tile, so each pair is counted only once.

    A pair is counted in the first table where it collides. If both nodes probe each other's bucket
    there, only the direction in which the query has the smaller node id is counted.
    """

    def probes_bucket(probes: np.ndarray, primary_buckets: np.ndarray) -> np.ndarray:
        return (probes == primary_buckets[:, None]).any(axis=1)

    left, right = np.nonzero(is_similar)
    for prev_table in range(table):
        seen = probes_bucket(
            query_buckets[left, prev_table], indexed_buckets[right, prev_table, 0]
        )
        seen |= probes_bucket(
            indexed_buckets[right, prev_table], query_buckets[left, prev_table, 0]
        )
        left, right = left[~seen], right[~seen]
    keep = query_is_smaller[left, right] | ~probes_bucket(
        indexed_buckets[right, table], query_buckets[left, table, 0]
    )
    return left[keep], right[keep]


def _verify_candidates(
    candidates: DataFrame, threshold: float, n_tables: int
) -> DataFrame:
    """Return ``(node, parent, n_links)`` per tile for nodes with verified links in that tile."""

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        nodes = tile["node"].to_numpy()
        vectors = _to_scaled_matrix(tile["embedding"])
        queries, indexed = (
            np.flatnonzero(tile[role]) for role in ("is_visitor", "is_host")
        )
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        norm_products = np.sqrt(
            np.outer(squared_norms[queries], squared_norms[indexed])
        )
        is_similar = vectors[queries] @ vectors[indexed].T / norm_products >= threshold
        is_similar &= queries[:, None] != indexed
        if not is_similar.any():
            return [], [], []
        buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), n_tables, -1)
        query_is_smaller = nodes[queries, None] < nodes[indexed]
        table = tile["table"][0].as_py()
        left, right = _deduplicate_pairs(
            is_similar, buckets[queries], buckets[indexed], query_is_smaller, table
        )
        left = queries[left]
        right = indexed[right]
        weights = tile["weight"].to_numpy()
        n_links = np.bincount(
            np.append(left, right), weights[np.append(right, left)], len(tile)
        )
        linked = n_links > 0
        parents = nodes[find_local_components(len(tile), left, right)]
        return nodes[linked], parents[linked], n_links[linked].astype(np.int64)

    return map_groups(
        candidates, "tile", verify_tile, "node long, parent long, n_links long"
    )


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    lsh: CrossPolytopeLSH | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows are linked if LSH finds the pair and their double-precision cosine similarity is at
    least ``threshold``. ``n_links`` counts the other directly linked rows, including duplicates.
    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if
    that is the row's own id (never for a null id). Vectors that are null, empty or zero, or contain
    a null or non-finite value, are never linked, nor are vectors of different dimensions. The
    default ``lsh`` suits thresholds of 0.95 and above; lower thresholds need more tables.
    """
    require_columns(vectors, "vec_id", "embedding")
    lsh = lsh or CrossPolytopeLSH.for_size(vectors.count())
    nodes = _build_vector_nodes(vectors, lsh)
    payload = nodes.select("node", "weight", "embedding", "buckets")
    candidates = _assign_bucket_tiles(nodes, lsh.n_probes, block_size).join(
        payload, "node"
    )
    links = materialize(_verify_candidates(candidates, threshold, lsh.n_tables))

    roots = find_connected_components(links.filter("node != parent"))
    results = (
        with_component_ids(nodes.select("node", "digest", "weight", "least_id"), roots)
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .selectExpr(
            "digest", "coalesce(n_links, 0) + weight - 1 AS n_links", "component_id"
        )
    )
    passthrough_cols = get_non_conflicting_columns(
        vectors, ["n_links", "component_id", "kept"]
    )
    keyed_vectors = vectors.select(
        struct(*passthrough_cols).alias("row"), expr(_DIGEST_SQL).alias("digest")
    )
    return (
        join_salted(keyed_vectors, results, "digest", "left")
        .selectExpr(
            "row.*",
            "coalesce(n_links, 0) AS n_links",
            "cast(coalesce(component_id, row.vec_id) AS long) AS component_id",
        )
        .selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
    )
