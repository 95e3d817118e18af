"""Learned space partitioning for nearest neighbour search.

See Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020). The k-NN graph
of a sample is split into balanced partitions with a small edge cut. A small neural network is then trained to predict
which partitions hold a vector's neighbours, which generalizes the partitioning to vectors outside the sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.learning import Adam, softmax

GRAPH_NEIGHBOURS = 10
MATMUL_BATCH_SIZE = 512
SMOOTHING_STEPS = 40
REFINING_STEPS = 20
HIDDEN_UNITS = 128
TRAINING_STEPS = 600
BATCH_SIZE = 256
LEARNING_RATE = 0.01


class Router(NamedTuple):
    """A network with one hidden layer that predicts partition probabilities from an L2-normalized vector."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        return len(self.hidden)

    @property
    def partitions(self) -> int:
        return len(self.output_bias)

    def likeliest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` partitions for each vector, in descending order of probability."""
        _, logits = self.layers(l2_normalize(vectors))
        return np.argsort(-logits, axis=1, kind="stable")[:, :k].astype(np.int32)

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length. Max-abs scaling is applied first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Train a router with up to ``num_partitions`` partitions, or one if the sample has fewer than two vectors."""
    rng = np.random.default_rng(seed)
    num_partitions = max(1, min(num_partitions, len(sample)))
    router = Router(
        rng.normal(size=(sample.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(size=(HIDDEN_UNITS, num_partitions)) / HIDDEN_UNITS,
        np.zeros(num_partitions),
    )
    if num_partitions == 1:
        return router
    inputs = l2_normalize(sample)
    neighbours = build_knn_graph(inputs)
    labels = balanced_partition(neighbours, num_partitions, rng)
    neighbour_labels = np.column_stack([labels, labels[neighbours]])
    optimizer = Adam(router)
    for step in range(TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=BATCH_SIZE)
        activations, logits = router.layers(inputs[batch])
        d_logits = softmax(logits)
        np.subtract.at(
            d_logits,
            (np.arange(BATCH_SIZE)[:, None], neighbour_labels[batch]),
            1 / neighbour_labels.shape[1],
        )
        d_hidden = d_logits @ router.output.T * (activations > 0)
        gradients = [
            inputs[batch].T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(axis=0),
        ]
        optimizer.step(gradients, LEARNING_RATE * (1 - step / TRAINING_STEPS))
    return router


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours by inner product, excluding the vector itself."""
    vectors, degree, batches = (
        vectors.astype(np.float32),
        min(GRAPH_NEIGHBOURS, len(vectors) - 1),
        [],
    )
    for start in range(0, len(vectors), MATMUL_BATCH_SIZE):
        scores = vectors[start : start + MATMUL_BATCH_SIZE] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        batches.append(np.argpartition(scores, -degree, axis=1)[:, -degree:].copy())
    return np.vstack(batches)


def balanced_partition(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition label by recursive bisection. Partition sizes differ only by rounding."""
    nodes = np.arange(len(neighbours))
    edges = np.array([nodes.repeat(neighbours.shape[1]), neighbours.ravel()])
    labels = np.zeros(len(nodes), np.int64)
    stack = [(nodes, np.hstack([edges, edges[::-1]]), num_partitions)]
    while stack:
        nodes, edges, num_partitions = stack.pop()
        if num_partitions == 1:
            continue
        is_upper = _bisect(
            len(nodes), edges, len(nodes) * (num_partitions // 2) // num_partitions, rng
        )
        labels[nodes[is_upper]] += num_partitions - num_partitions // 2
        for mask, side_partitions in (
            (is_upper, num_partitions // 2),
            (~is_upper, num_partitions - num_partitions // 2),
        ):
            local_ids = np.cumsum(mask) - 1
            stack.append(
                (
                    nodes[mask],
                    local_ids[edges[:, mask[edges].all(axis=0)]],
                    side_partitions,
                )
            )
    return labels


def _bisect(
    num_nodes: int, edges: np.ndarray, upper_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask that selects ``upper_size`` nodes with a small edge cut.

    Smoothing random scores along the edges approximates the graph's spectral ordering, which is split at the target
    size. Refinement then moves nodes towards the side holding most of their neighbours, keeping both sizes fixed.
    """
    degrees = np.maximum(np.bincount(edges[0], minlength=num_nodes), 1)

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], num_nodes) / degrees

    def select_top_nodes(values: np.ndarray) -> np.ndarray:
        mask = np.zeros(num_nodes, bool)
        mask[np.argsort(-values, kind="stable")[:upper_size]] = True
        return mask

    scores = rng.normal(size=num_nodes)
    for _ in range(SMOOTHING_STEPS):
        scores += average_neighbours(scores)
        scores = (scores - scores.mean()) / (scores.std() or 1)
    for _ in range(REFINING_STEPS):
        scores = scores / 2 + average_neighbours(
            np.where(select_top_nodes(scores), 1.0, -1.0)
        )
    return select_top_nodes(scores)
