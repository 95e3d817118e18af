"""A NumPy implementation of a bidirectional LSTM with a linear-chain conditional random field (BiLSTM-CRF).

See Lample et al., "Neural Architectures for Named Entity Recognition" (2016). Inputs are arrays of symbols with shape
(time steps, batch size). The batch is the last axis of every array, so each time step takes only a few large
vectorized operations. Both directions are computed together along a leading axis of size 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.learning import Adam

EMBEDDING_SIZE = 7
HIDDEN_SIZE = 10
LEARNING_RATE = 0.02
MAX_GRADIENT_NORM = 5.0


class _Step(NamedTuple):
    """Activations for one time step. Axis 1 of ``gates`` is ordered input, forget, output, cell candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class LstmCrf(NamedTuple):
    """A BiLSTM-CRF sequence tagger. ``transitions[a, b]`` is the score of a transition from tag a to tag b."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, symbol_groups: np.ndarray, num_tags: int, rng: np.random.Generator
    ) -> LstmCrf:
        """Randomly initialize a model. Symbols with the same id in ``symbol_groups`` get nearly equal embeddings."""
        recurrent = rng.normal(
            scale=0.15, size=(2, 4 * HIDDEN_SIZE, EMBEDDING_SIZE + HIDDEN_SIZE + 1)
        )
        recurrent[:, HIDDEN_SIZE : 2 * HIDDEN_SIZE, -1] = 0.7
        embedding = rng.normal(
            rng.normal(size=(EMBEDDING_SIZE, symbol_groups.max() + 1))[
                :, symbol_groups
            ],
            0.1,
        )
        output = rng.normal(scale=0.3, size=(2, num_tags, HIDDEN_SIZE))
        weights = (embedding, recurrent, output, np.zeros((num_tags, num_tags)))
        return cls(*(np.ascontiguousarray(weight, np.float32) for weight in weights))

    def fit(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], num_steps: int
    ) -> None:
        """Train in place on ``num_steps`` batches of symbols and tags, maximizing the likelihood of the tags."""
        optimizer = Adam(self)
        for step in range(num_steps):
            _, gradients = self.loss_and_gradients(*next_batch())
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            clipped = [
                gradient * MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)
                for gradient in gradients
            ]
            optimizer.step(clipped, LEARNING_RATE * min(1, 2 * (1 - step / num_steps)))

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most probable tags for each sequence using Viterbi decoding."""
        scores = self.emissions(symbols)
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
        tags = np.empty(symbols.shape, np.uint8)
        tags[-1] = scores[-1].argmax(axis=0)
        for t in reversed(range(len(scores) - 1)):
            tags[t] = (scores[t] + self.transitions.take(tags[t + 1], axis=1)).argmax(
                axis=0
            )
        return tags

    def emissions(
        self, symbols: np.ndarray, steps: list[_Step] | None = None
    ) -> np.ndarray:
        """Compute emission scores with shape (time steps, tags, batch size)."""
        scores = np.zeros(
            (len(symbols), len(self.transitions), symbols.shape[1]), self.output.dtype
        )
        for t, step in enumerate(steps or self._steps(symbols)):
            forward_scores, backward_scores = self.output @ step.hidden
            scores[t] += forward_scores
            scores[~t] += backward_scores
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, LstmCrf]:
        """Compute the mean negative log-likelihood per sequence and its gradients by backpropagation through time."""
        steps = list(self._steps(symbols))
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            self.emissions(symbols, steps), self.transitions, tags
        )
        d_scores = _stack_bidirectional(d_scores.astype(self.output.dtype))
        d_recurrent = np.zeros_like(self.recurrent)
        d_output = np.zeros_like(self.output)
        d_embedded = np.empty((EMBEDDING_SIZE, len(steps), 2, symbols.shape[1]))
        d_hidden = d_cell = np.zeros_like(steps[0].hidden)
        for t, step in reversed(list(enumerate(steps))):
            in_gate, forget_gate, out_gate, candidate = step.gates.swapaxes(0, 1)
            d_output += d_scores[t] @ step.hidden.mT
            d_hidden = d_hidden + self.output.mT @ d_scores[t]
            d_cell = d_cell + d_hidden * out_gate * (1 - step.squashed_cell**2)
            d_gates = np.stack(
                [
                    d_cell * candidate,
                    d_cell * step.earlier_cell,
                    d_hidden * step.squashed_cell,
                    d_cell * in_gate,
                ],
                axis=1,
            )
            d_gates[:, :3] *= 2 * step.gates[:, :3] * (1 - step.gates[:, :3])
            d_gates[:, 3] *= 1 - candidate**2
            d_gates = d_gates.reshape(2, 4 * HIDDEN_SIZE, -1)
            d_recurrent += d_gates @ step.inputs.mT
            d_inputs = self.recurrent.mT @ d_gates
            d_embedded[:, t] = d_inputs[:, :EMBEDDING_SIZE].swapaxes(0, 1)
            d_hidden = d_inputs[:, EMBEDDING_SIZE:-1]
            d_cell = d_cell * forget_gate
        symbol_ids = _stack_bidirectional(symbols).ravel()
        d_embedding = np.array(
            [
                np.bincount(symbol_ids, row.ravel(), self.embedding.shape[1])
                for row in d_embedded
            ]
        )
        return loss, LstmCrf(d_embedding, d_recurrent, d_output, d_transitions)

    def _steps(self, symbols: np.ndarray) -> Iterator[_Step]:
        """Run the LSTM forward pass, yielding the activations at each time step.

        Sigmoids are computed as (1 + tanh) / 2, so a single tanh call covers all three gates and the candidate.
        """
        hidden = cell = np.zeros(
            (2, HIDDEN_SIZE, symbols.shape[1]), self.recurrent.dtype
        )
        bias = np.ones_like(hidden[:, :1])
        for symbol_ids in _stack_bidirectional(symbols):
            inputs = np.concatenate(
                [self.embedding.take(symbol_ids, axis=1).swapaxes(0, 1), hidden, bias],
                axis=1,
            )
            gates = (self.recurrent @ inputs).reshape(2, 4, HIDDEN_SIZE, -1)
            np.tanh(gates, out=gates)
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            in_gate, forget_gate, out_gate, candidate = gates.swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = out_gate * tanh_cell
            yield _Step(inputs, gates, prev_cell, tanh_cell, hidden)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean CRF loss and its gradients (expected minus observed counts) using scaled forward-backward."""
    exp_transitions = np.exp(transitions, dtype=float)
    potentials = np.exp(scores, dtype=float)
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    scales = np.empty(tags.shape)
    for t in range(len(scores)):
        unnormalized = potentials[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scales[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scales[t]
    potentials /= scales[:, None]
    for t in reversed(range(len(scores) - 1)):
        backward[t] = exp_transitions @ (potentials[t + 1] * backward[t + 1])
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    expected_counts = exp_transitions * (
        forward[:-1] @ (potentials * backward)[1:].mT
    ).sum(axis=0)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    batch_size = tags.shape[1]
    return (
        loss / batch_size,
        (forward * backward - one_hot) / batch_size,
        (expected_counts - observed_counts) / batch_size,
    )
