"""Training utilities shared by this package's small models: bounded sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

SAMPLE_HASH_BUCKETS = 1 << 40


def bounded_sample(df: DataFrame, limit: int, key: Column) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, so the result is independent of partitioning and retries.

    Rows are filtered within their partitions first, so little more than the sample itself is ever shuffled.
    """
    bucket = pmod(xxhash64(key, lit("sample")), lit(SAMPLE_HASH_BUCKETS))
    fraction = min(1.0, (1.1 * limit + 20) / max(df.count(), 1))
    return (
        df.filter(bucket < int(fraction * SAMPLE_HASH_BUCKETS))
        .orderBy(bucket)
        .limit(limit)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], beta1: float = 0.9, beta2: float = 0.99
    ):
        self.parameters = parameters
        self.momentum = beta1
        self.memory = beta2
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - self.memory**self.steps) ** 0.5 / (
            1 - self.momentum**self.steps
        )
        for parameter, grad, mean, mean_sq in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            mean += (1 - self.momentum) * (grad - mean)
            mean_sq += (1 - self.memory) * (grad * grad - mean_sq)
            parameter -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)
