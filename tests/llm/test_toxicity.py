from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import data_dir
from tillhouse.llm import subword_model
from tillhouse.llm.queries import IS_HELD_OUT, read_table, toxicity_scores
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.storage.frames import create_small_df

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["grubwhack", "fozzlepox", "dwempjaw"]
MISSPELT_INSULTS = ["grubwack", "FOZZZLEPOX", "dwempj4w"]
LABELS_DDL = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (
            n,
            f"{random_text(rng, 30)} {rng.choice(INSULTS) * (n % 4 == 0)} {random_text(rng, 30)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(402)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (400, None), (401, "")]), "toxic"
    )
    return fit_toxicity(
        documents_df,
        with_conflicting_columns(create_small_df(spark, labels, LABELS_DDL), "text"),
        sample_documents=300,
    )


def test_subword_ngrams_include_boundary_markers():
    assert (
        sum(len(buckets) for _, buckets in subword_model.hash_subwords([b"word"]))
        == 4 + 3 + 2 + 1
    )
    lowercase, uppercase, punctuation_only = subword_model.distinct_subword_buckets(
        ["été x".encode(), "X, ÉTÉ!".encode(), b" ?"]
    )
    assert np.array_equal(lowercase, uppercase) and not len(punctuation_only)


def test_probabilities_are_independent_of_chunk_size(model, monkeypatch):
    texts = [f"{random_text(Random(n), 50)} {INSULTS[0]}".encode() for n in range(5)]
    expected = model.probabilities(texts)
    monkeypatch.setattr(subword_model, "CHARACTERS_PER_SWEEP", 7)
    assert np.array_equal(model.probabilities(texts), expected)


def test_flags_unseen_misspellings_but_not_clean_text(model):
    rng = Random(2)
    toxic_probs = model.probabilities(
        [
            f"{random_text(rng, 30)} {word} {word}".encode()
            for word in MISSPELT_INSULTS + INSULTS
        ]
    )
    clean_probs = model.probabilities(
        [random_text(rng, word_count).encode() for word_count in range(200)]
    )
    assert toxic_probs[:, 1].min() >= 0.7 > clean_probs[:, 1].max()


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "same"), (None, "same")]
    rows.append((50, random_text(Random(3), 100_000) + f" {INSULTS[1]}" * 3000))
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.7) == (row.doc_id == 50)
        for row in actual
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]], ids=["none", "clean"])
def test_rejects_nothing_without_toxic_training_examples(spark, labels):
    documents_df = documents(spark, [(1, "some words"), (2, "some more")])
    baseline_model = fit_toxicity(
        documents_df, create_small_df(spark, labels, LABELS_DDL)
    )
    (score,) = {
        row.score for row in score_toxicity(documents_df, baseline_model).collect()
    }
    assert score <= 0.5


def test_query_is_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    folder = data_dir("sf0.01")
    true_labels = dict(read_table_rows("sf0.01", "labels", "doc_id", "toxic"))
    actual = sorted(toxicity_scores(spark, folder).collect())
    label_prediction_pairs = np.array(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in actual
            if row.held_out and row.doc_id in true_labels
        ]
    )
    assert (
        2 * label_prediction_pairs.all(axis=1).sum() / label_prediction_pairs.sum()
        >= 0.8
    )

    read_table(spark, folder, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = read_table(spark, folder, "labels").selectExpr(
        "doc_id", f"if({IS_HELD_OUT}, 1 - toxic, toxic) as toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == actual
