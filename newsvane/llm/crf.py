"""A skip-chain conditional random field with loopy belief propagation.

In addition to its chain edge, each token has a skip edge to the next similar token in the document,
so evidence at one mention propagates to the others. See Sutton and McCallum, "Collective
Segmentation and Labeling of Distant Entities in Information Extraction" (2004). Arrays have one
row per label and one column per token. Label 0 is the non-entity label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 30
# A token sends messages in the next iteration if its log odds change by more than this.
_TOLERANCE = 0.01
# A token is initially active if the odds of any entity label against label 0 exceed this.
_INITIAL_MESSAGE_THRESHOLD = 1e-3


@dataclass(frozen=True)
class TokenGraph:
    """Token features and edges for a batch of documents.

    ``features`` has one row per template, holding each token's feature index. ``neighbours`` has
    four rows: the next and previous token, and the next and previous similar token (-1 if absent).
    The reverse of direction ``d`` is therefore ``d ^ 1``.
    """

    features: np.ndarray
    neighbours: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


@dataclass(frozen=True)
class SkipChainCrf:
    """Skip-chain CRF model.

    ``unary`` weights are indexed by template, label and feature; ``pairwise`` weights by edge type
    (chain or skip) and label pair.
    """

    unary: np.ndarray
    pairwise: np.ndarray

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation; return log beliefs and the latest incoming messages by direction.

        Messages are initialized as if every sender had label 0. This holds for nearly all tokens,
        so only the few exceptions and the tokens they affect are visited.
        """
        chain, skip = self.pairwise
        potentials = np.stack([chain, chain.T, skip, skip.T])
        initial_messages = potentials[:, 0] - potentials[:, 0, :1]
        incoming = initial_messages[:, :, None] * (
            graph.neighbours[[1, 0, 3, 2], None] >= 0
        )
        beliefs = incoming.sum(axis=0)
        for weights, features in zip(self.unary, graph.features, strict=True):
            beliefs += weights.take(features, axis=1)

        active = np.flatnonzero(
            beliefs[1:].max(axis=0) - beliefs[0] > np.log(_INITIAL_MESSAGE_THRESHOLD)
        )
        for _ in range(_MAX_ITERATIONS):
            next_active = []
            for direction, potential in enumerate(np.exp(potentials)):
                senders = active[graph.neighbours[direction, active] >= 0]
                targets = graph.neighbours[direction, senders]
                cavity_probs = _softmax(
                    beliefs.take(senders, 1) - incoming[direction ^ 1].take(senders, 1)
                )
                messages = np.log(potential.T @ cavity_probs)
                deltas = messages - messages[0] - incoming[direction].take(targets, 1)
                incoming[direction][:, targets] += deltas
                beliefs[:, targets] += deltas
                next_active.append(targets[np.abs(deltas).max(axis=0) > _TOLERANCE])
            if not len(active := np.unique(np.concatenate(next_active))):
                break
        return beliefs, incoming

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _softmax(self._propagate(graph)[0])

    def best_labels(self, graph: TokenGraph, min_confidence: float) -> np.ndarray:
        """Predict the most probable label for each token.

        A same-label span falls back to label 0 unless one of its tokens reaches ``min_confidence``.
        """
        beliefs = self._propagate(graph)[0]
        labels = np.zeros(beliefs.shape[1], np.int8)
        candidates = np.flatnonzero(beliefs[1:].max(axis=0) > beliefs[0])
        probs = _softmax(beliefs[:, candidates])
        predicted = probs.argmax(axis=0)
        span_ids = np.cumsum(
            (np.diff(candidates, prepend=-2) > 1) | (np.diff(predicted, prepend=0) != 0)
        )
        labels[candidates] = predicted * np.isin(
            span_ids, span_ids[probs.max(axis=0) >= min_confidence]
        )
        return labels

    def _gradients(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the unary and pairwise gradients as observed minus expected counts."""
        _, n_labels, n_features = self.unary.shape
        beliefs, incoming = self._propagate(graph)
        one_hot = np.eye(n_labels)[:, labels]
        errors = one_hot - _softmax(beliefs)
        unary = [
            [np.bincount(f, error, n_features) for error in errors]
            for f in graph.features
        ]
        pairwise = []
        for direction, potential in zip((0, 2), np.exp(self.pairwise), strict=True):
            left = np.flatnonzero(graph.neighbours[direction] >= 0)
            right = graph.neighbours[direction, left]
            left_cavity = _softmax(
                beliefs.take(left, 1) - incoming[direction ^ 1].take(left, 1)
            )
            right_cavity = _softmax(
                beliefs.take(right, 1) - incoming[direction].take(right, 1)
            )
            left_cavity /= (left_cavity * (potential @ right_cavity)).sum(axis=0)
            expected = potential * (left_cavity @ right_cavity.T)
            pairwise.append(one_hot[:, left] @ one_hot[:, right].T - expected)
        # Skip edges may only penalize disagreement; otherwise repetition alone counts as evidence.
        np.fill_diagonal(pairwise[1], 0)
        return np.array(unary), np.array(pairwise)

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        n_labels: int,
        n_features: int,
        epochs: int = 8,
        learning_rate: float = 0.4,
        weight_decay: float = 0.003,
    ) -> SkipChainCrf:
        """Maximize the approximate likelihood of labeled graphs using AdaGrad with weight decay."""
        unary = np.zeros(
            (len(batches[0][0].features), n_labels, n_features), np.float32
        )
        model = cls(unary, np.zeros((2, n_labels, n_labels), np.float32))
        parameters = model.unary, model.pairwise
        accumulators = [np.ones_like(weights) for weights in parameters]
        for graph, labels in list(batches) * epochs:
            gradients = model._gradients(graph, labels)
            for weights, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                gradient -= weight_decay * weights
                accumulator += gradient**2
                weights += learning_rate * gradient / np.sqrt(accumulator)
        return model
