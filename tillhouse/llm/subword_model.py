"""A text classifier that averages embeddings of character n-grams and feeds the mean to a linear softmax.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), and Bojanowski et al., "Enriching Word
Vectors with Subword Information" (2017). A misspelt word keeps most of its n-grams, so its embedding stays similar.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

from tillhouse.llm.learning import Adam, softmax

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARACTERS_PER_SWEEP = 1 << 17
# Pad every bag with this many zero vectors so that one spurious n-gram can't dominate a very short text's prediction.
PADDING = 200
EMBEDDING_DIM = 8
TRAINING_STEPS = 150
LEARNING_RATE = 0.1


class NgramBags(NamedTuple):
    """Sparse bags of n-grams in COO format: ``text`` index, vocabulary ``entry`` and relative frequency (``share``)."""

    text: np.ndarray
    entry: np.ndarray
    share: np.ndarray


@dataclass
class Vocabulary:
    """The n-gram hash ``buckets`` that have an embedding. Out-of-vocabulary n-grams map to the zero vector."""

    buckets: np.ndarray

    def bags(self, texts: Sequence[bytes]) -> NgramBags:
        totals = np.full(len(texts), PADDING)
        pair_batches = [np.empty(0, np.int64)]
        for text_ids, buckets in hash_subwords(texts):
            totals += np.bincount(text_ids, minlength=len(texts))
            vocab_ids = self._entries[buckets]
            in_vocab = np.flatnonzero(vocab_ids >= 0)
            pair_batches.append(text_ids[in_vocab] << BUCKET_BITS | vocab_ids[in_vocab])
        pairs, counts = np.unique(np.concatenate(pair_batches), return_counts=True)
        rows, cols = np.divmod(pairs, 1 << BUCKET_BITS)
        return NgramBags(rows, cols, counts / totals[rows])

    @cached_property
    def _entries(self) -> np.ndarray:
        vocab_ids = np.full(1 << BUCKET_BITS, -1, np.int32)
        vocab_ids[self.buckets] = np.arange(len(self.buckets))
        return vocab_ids


class SubwordClassifier(NamedTuple):
    vocabulary: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return class probabilities, with one row per text and one column per class."""
        return softmax(self.logits(self.vocabulary.bags(texts), len(texts)))

    def logits(self, bags: NgramBags, num_texts: int) -> np.ndarray:
        """Compute class logits. The output layer is linear, so it is applied once per embedding before mean pooling."""
        projected = (self.embeddings @ self.output).T
        means = [
            np.bincount(bags.text, bags.share * weights[bags.entry], num_texts)
            for weights in projected
        ]
        return np.column_stack(means) + self.bias


def hash_subwords(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of text indices and hash buckets for the n-grams of each lower-cased word with boundary markers."""
    lowered = [text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *lowered, " " * LONGEST_GRAM]).encode("utf-32-le"), np.uint32
    )
    text_ids = np.arange(len(texts)).repeat([len(text) + 1 for text in lowered])
    for batch_start in range(0, len(text_ids), CHARACTERS_PER_SWEEP):
        batch_text_ids = text_ids[batch_start : batch_start + CHARACTERS_PER_SWEEP]
        characters = code_points[
            batch_start : batch_start + len(batch_text_ids) + LONGEST_GRAM
        ]
        in_word = _word_character_mask()[characters]
        characters = np.where(in_word, characters, np.uint32(ord(" ")))
        hashes = np.zeros(len(batch_text_ids), np.uint32)
        is_valid = np.ones(len(batch_text_ids), bool)
        for offset in range(LONGEST_GRAM):
            hashes = (
                (hashes ^ (hashes >> 15))
                + characters[offset : offset + len(batch_text_ids)]
            ) * HASH_MULTIPLIER
            if offset + 1 >= SHORTEST_GRAM:
                starts = np.flatnonzero(is_valid)
                yield batch_text_ids[starts], hashes[starts] >> (32 - BUCKET_BITS)
            if offset:
                is_valid &= in_word[offset : offset + len(batch_text_ids)]


def distinct_subword_buckets(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the distinct n-gram hash buckets in each text."""
    pairs = np.sort(
        np.concatenate(
            [
                text_ids << BUCKET_BITS | buckets
                for text_ids, buckets in hash_subwords(texts)
            ]
        )
    )
    rows, distinct_buckets = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], 1 << BUCKET_BITS
    )
    return np.split(
        distinct_buckets.astype(np.int32),
        np.searchsorted(rows, np.arange(1, len(texts))),
    )


def fit_classifier(
    vocabulary: Vocabulary, lr_scales: np.ndarray, bags: NgramBags, labels: np.ndarray
) -> SubwordClassifier:
    """Jointly train the embeddings and output layer on texts labelled 0 or 1 by minimizing cross-entropy.

    ``lr_scales`` scales each embedding's learning rate, so discriminative n-grams are learned faster than those that
    only help to memorize the examples. The minority class is upweighted by the square root of the class ratio.
    """
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels, minlength=2)
    unscaled = np.zeros((len(lr_scales), EMBEDDING_DIM))
    output = rng.normal(size=(EMBEDDING_DIM, 2))
    bias = np.log(class_counts + 1.0)
    optimizer = Adam([unscaled, output, bias])
    for step in range(TRAINING_STEPS):
        model = SubwordClassifier(
            vocabulary, unscaled * lr_scales[:, None], output, bias
        )
        d_logits = (
            softmax(model.logits(bags, len(labels))) - np.eye(2)[labels]
        ) / np.sqrt(class_counts[labels, None])
        class_grads = [
            np.bincount(bags.entry, bags.share * grad[bags.text], len(lr_scales))
            for grad in d_logits.T
        ]
        d_projected = np.column_stack(class_grads)
        gradients = [
            d_projected @ output.T * lr_scales[:, None],
            model.embeddings.T @ d_projected,
            d_logits.sum(axis=0),
        ]
        optimizer.step(gradients, LEARNING_RATE * (1 - step / TRAINING_STEPS))
    return SubwordClassifier(vocabulary, unscaled * lr_scales[:, None], output, bias)


@cache
def _word_character_mask() -> np.ndarray:
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
