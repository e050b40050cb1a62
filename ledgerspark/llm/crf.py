"""Conditional random field (CRF) training and inference using loopy belief propagation.

Score arrays have one row per label and one column per node or edge.
"""

from dataclasses import dataclass

import numpy as np

# Fixed iteration count, so a text's labels do not depend on the other texts in its block.
MESSAGE_PASSING_ITERATIONS = 12
_DAMPING = np.float32(0.25)
_LOG_ZERO = np.float32(-1e4)


@dataclass(frozen=True)
class Graph:
    """Node features, label constraints and edges of a CRF graph.

    Attributes:
        features, values: Feature index and value of each node, with one row per feature template.
        allowed: Boolean mask of the labels each node may take.
        edges: Endpoint node indices, as one ``(2, num_edges)`` array per edge type.
    """

    features: np.ndarray
    values: np.ndarray
    allowed: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Weights:
    """Log potentials, indexed by (label, feature) for nodes and (type, label, label) for edges."""

    nodes: np.ndarray
    edges: np.ndarray


def marginals(graph: Graph, weights: Weights, allowed: np.ndarray) -> np.ndarray:
    """Return each node's marginal label probabilities, conditioned on the allowed labels."""
    return _pass_messages(graph, weights, allowed)[0]


def train(
    graph: Graph,
    observed: np.ndarray,
    prior: Weights,
    variance: float = 2.0,
    steps: int = 40,
) -> Weights:
    """Maximise the likelihood of partially observed labels under a Gaussian prior using AdaGrad.

    Edge potentials are constrained to be attractive: weights are zero for matching labels and
    non-positive otherwise. This stops a long run of nodes taking a label none has evidence for.

    Args:
        observed: Mask of each node's candidate labels. Nodes with several are marginalised out.
    """
    weights = [prior.nodes.copy(), prior.edges.copy()]
    grad_sq_sums = [1.0, 1.0]
    off_diagonal = 1 - np.eye(len(prior.nodes))
    for _ in range(steps):
        empirical = _expected_counts(graph, Weights(*weights), observed)
        expected = _expected_counts(graph, Weights(*weights), graph.allowed | observed)
        for i, mean in enumerate((prior.nodes, prior.edges)):
            gradient = empirical[i] - expected[i] - (weights[i] - mean) / variance
            grad_sq_sums[i] = grad_sq_sums[i] + gradient**2
            weights[i] += 0.5 * gradient / np.sqrt(grad_sq_sums[i])
        weights[1] = np.minimum(weights[1], 0) * off_diagonal
    return Weights(*weights)


def _pass_messages(
    graph: Graph, weights: Weights, allowed: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run sum-product message passing; return node beliefs and cavity marginals per edge type."""
    unary_scores = np.where(allowed, np.float32(0), _LOG_ZERO)
    for features, values in zip(graph.features, graph.values, strict=True):
        unary_scores += weights.nodes.astype(np.float32).take(features, axis=1) * values
    potentials = np.exp(weights.edges, dtype=np.float32)
    # Incoming log messages at both endpoints (axis 1) of each edge, one array per edge type.
    messages = [
        np.zeros((len(unary_scores), *edges.shape), np.float32) for edges in graph.edges
    ]
    beliefs = unary_scores
    for _ in range(MESSAGE_PASSING_ITERATIONS):
        next_beliefs = unary_scores.copy()
        for edges, incoming, potential in zip(
            graph.edges, messages, potentials, strict=True
        ):
            cavity = _softmax(beliefs.take(edges, axis=1) - incoming)
            incoming *= _DAMPING
            incoming[:, 0] += (1 - _DAMPING) * np.log(potential @ cavity[:, 1])
            incoming[:, 1] += (1 - _DAMPING) * np.log(potential.T @ cavity[:, 0])
            for label, row in enumerate(next_beliefs):
                np.add.at(row, edges.ravel(), incoming[label].ravel())
        beliefs = next_beliefs
    pairs = zip(graph.edges, messages, strict=True)
    cavities = [
        _softmax(beliefs.take(edges, axis=1) - incoming) for edges, incoming in pairs
    ]
    return _softmax(beliefs), cavities


def _expected_counts(
    graph: Graph, weights: Weights, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    beliefs, cavities = _pass_messages(graph, weights, allowed)
    features = graph.features.ravel()
    size = weights.nodes.shape[1]
    node_counts = [
        np.bincount(features, (belief * graph.values).ravel(), size)
        for belief in beliefs
    ]
    edge_counts = []
    for cavity, potential in zip(cavities, np.exp(weights.edges), strict=True):
        src, dst = cavity[:, 0], cavity[:, 1]
        edge_counts.append(
            potential * ((src / (src * (potential @ dst)).sum(axis=0)) @ dst.T)
        )
    return np.array(node_counts), np.array(edge_counts)


def _softmax(scores: np.ndarray) -> np.ndarray:
    # Clamp the exponent to avoid subnormal floats, which are slow.
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    return exp_scores / exp_scores.sum(axis=0)
