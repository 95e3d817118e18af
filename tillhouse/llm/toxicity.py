"""Toxicity scoring with a character n-gram classifier trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode

from tillhouse.functions.sql import named_columns
from tillhouse.llm.learning import bounded_sample
from tillhouse.llm.subword_model import (
    NgramBags,
    SubwordClassifier,
    Vocabulary,
    distinct_subword_buckets,
    fit_classifier,
)
from tillhouse.llm.workers import with_computed_columns
from tillhouse.storage.scratch import materialize

# An n-gram is predictive if the toxic rate of its documents exceeds the base rate by this many standard errors.
WILSON_Z_SCORE = 3.0
MAX_LR_MULTIPLIER = 10.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 12_000,
    vocabulary_size: int = 16_384,
) -> SubwordClassifier:
    """Train on the full text of at most ``sample_documents`` documents whose ``toxic`` label is 0 or 1.

    Features come from the text only. Spark counts the sample's n-grams and only the ``vocabulary_size`` most
    predictive get an embedding, which bounds the training data collected to the driver regardless of text length.

    Invalid labels, null labels and labels without a document are ignored. An id with both labels is treated as toxic,
    and an id with several texts uses ``max(text)``. Unless both classes are present, all texts get the same score.
    """
    doc_labels = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(toxic="int(max(toxic))"))
    )
    matched_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        bounded_sample(matched_labels, sample_documents, col("doc_id"))
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = materialize(
        texts.groupBy("doc_id", "toxic").agg(*named_columns(text="max(text)"))
    )

    top_subwords = (
        _score_subwords(examples)
        .orderBy(desc("evidence"), "bucket")
        .limit(vocabulary_size)
        .toArrow()
    )
    vocabulary = Vocabulary(top_subwords["bucket"].to_numpy())
    evidence = top_subwords["evidence"].to_numpy()
    lr_multipliers = MAX_LR_MULTIPLIER * np.sqrt(evidence / evidence.max(initial=1e-9))
    return fit_classifier(
        vocabulary, lr_multipliers, *_build_training_set(examples, vocabulary)
    )


def score_toxicity(
    documents: DataFrame, model: SubwordClassifier, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability (0 to 1) that each document's full text is toxic.

    Null or empty text scores the same as text with no predictive n-grams. Rows are scored without a shuffle, duplicates
    get the same score, and only the model is broadcast. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        documents,
        ["text"],
        lambda texts: broadcast_model.value.probabilities(texts)[:, 1:].tolist(),
        f"`{column}` double",
    )


def _score_subwords(examples: DataFrame) -> DataFrame:
    """Compute ``evidence`` per ``bucket``: the Wilson lower bound of its toxic rate minus the base rate."""
    (base_rate,) = examples.selectExpr("coalesce(avg(toxic), 1D)").first()
    with_buckets = with_computed_columns(
        examples,
        ["text"],
        lambda texts: zip(distinct_subword_buckets(texts)),
        "buckets array<int>",
        without=["text"],
    )
    by_bucket = with_buckets.select(
        "toxic", explode("buckets").alias("bucket")
    ).groupBy("bucket")
    bucket_stats = by_bucket.agg(
        *named_columns(n="count(*)", share="avg(toxic)")
    ).filter("n > 1")
    z2_over_n = f"({WILSON_Z_SCORE**2}D / n)"
    lower_bound = f"(share + {z2_over_n} / 2 - sqrt({z2_over_n} * (share * (1 - share) + {z2_over_n} / 4))) / (1 + {z2_over_n})"
    return bucket_stats.selectExpr(
        "bucket", f"{lower_bound} - {base_rate}D as evidence"
    ).filter("evidence > 1e-9")


def _build_training_set(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[NgramBags, np.ndarray]:
    def vectorize(texts: list[bytes]) -> zip:
        bags = vocabulary.bags(texts)
        offsets = np.searchsorted(bags.text, np.arange(1, len(texts)))
        return zip(
            np.split(bags.entry.astype(np.int32), offsets),
            np.split(bags.share.astype(np.float32), offsets),
        )

    features = with_computed_columns(
        examples,
        ["text"],
        vectorize,
        "entries array<int>, shares array<float>",
        ["text"],
    )
    table = features.toArrow().sort_by("doc_id")
    text_indices = np.arange(len(table)).repeat(
        pc.list_value_length(table["entries"]).to_numpy()
    )
    vocab_indices, weights = (
        pc.list_flatten(table[column]).to_numpy() for column in ("entries", "shares")
    )
    return (
        NgramBags(text_indices, vocab_indices.astype(np.int64), weights),
        table["toxic"].to_numpy(),
    )
