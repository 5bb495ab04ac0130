"""Tests for embedding clustering against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from newsvane.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from newsvane.llm.embeddings import group_similar_vectors
from tests.llm import corpora
from tests.support import collect_tuples

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def _make_vectors_at_cosine(rng, vectors, cosine):
    """For each input unit vector, return a random unit vector with the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * _l2_normalize(orthogonal)


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hadamard_transform_is_orthogonal():
    matrix = hadamard_transform(np.eye(64))
    assert (
        set(matrix.ravel()) == {-1, 1} and (matrix @ matrix.T == 64 * np.eye(64)).all()
    )


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(8, 1e3), (64, 1e3), (300, 1e3), (64, 1e9)]
)
def test_lsh_recall_at_similarity_threshold(dimension, n_vectors):
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeLSH.for_size(int(n_vectors))
    vectors = _l2_normalize(rng.normal(size=(500, dimension)))
    left = lsh.buckets(vectors)
    right = lsh.buckets(_make_vectors_at_cosine(rng, vectors, 0.95))
    collisions = (left[:, :, :1] == right) | (left == right[:, :, :1])
    assert collisions.any(axis=(1, 2)).mean() >= 0.98


def test_links_and_components_match_brute_force_with_tiled_buckets(spark):
    rng = np.random.default_rng(1)
    base_vectors = _l2_normalize(rng.normal(size=(150, 48)))
    dense_cluster = _make_vectors_at_cosine(rng, base_vectors[[0] * 100], 0.995)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(_make_vectors_at_cosine(rng, chain[-1], 0.965))
    above_threshold = _make_vectors_at_cosine(rng, base_vectors[2:20], 0.97)
    below_threshold = _make_vectors_at_cosine(rng, base_vectors[20:50], 0.9499)
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            dense_cluster[:5],
            3 * base_vectors[60:63],
            *chain,
            above_threshold,
            below_threshold,
        ]
    )
    vectors = rng.permutation(vectors)

    adjacency = _l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.95
    ids = list(range(len(vectors)))
    component_ids = corpora.compute_component_ids(ids, np.argwhere(adjacency))
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], i == component_ids[i])
        for i in ids
    ]
    embeddings_df = corpora.create_df_with_conflicting_columns(
        spark, SCHEMA, enumerate(vectors.tolist())
    )
    corpora.assert_rows_equal_unordered(
        group_similar_vectors(embeddings_df, block_size=40).select(*RESULT_COLUMNS),
        expected,
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e200, 2e200]),
        (21, [1e-200, 2e-200]),
        (None, [1.0, 2.0]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (23, [-1.0, -2.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22)
    ]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(23, 1, 23, True)] * 2
    grouped_df = group_similar_vectors(
        corpora.create_df_with_conflicting_columns(spark, SCHEMA, rows)
    )
    corpora.assert_rows_equal_unordered(grouped_df.select(*RESULT_COLUMNS), expected)


def test_empty_input(spark):
    assert (
        collect_tuples(
            group_similar_vectors(
                corpora.create_df_with_conflicting_columns(spark, SCHEMA, [])
            )
        )
        == []
    )
