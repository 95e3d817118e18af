"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir
from tillhouse.llm import pii
from tillhouse.llm.lstm_crf import LstmCrf
from tillhouse.llm.pii_rules import KINDS, Span, find_rule_spans
from tillhouse.llm.queries import pii_spans
from tillhouse.llm.span_tagger import WINDOW_SIZE, predict_spans
from tillhouse.storage.frames import create_small_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"@.+- ()aé01", "b.c", "255", "256", "1.2.", "4111 1111", "11111111"]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            digit if index % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for index, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind in KINDS
        for match in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_pii(kind, rng):
    templates = {
        "email": f"{random_text(rng, 1)}@{random_text(rng, 1)}.example",
        "ip": "1#.##.#.1##",
        "card": "#" * 16,
    }
    return re.sub(
        "#", lambda _: str(rng.randrange(10)), templates.get(kind, "+1 (###) 555-01##")
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    texts = [
        f"{random_text(rng, 25)} {generate_fake_pii(kind, rng)} {random_text(rng, 25)}"
        for kind in KINDS * 40
    ] + EDGE_CASE_TEXTS
    return pii.fit_pii_tagger(
        pii.label_by_rules(
            with_conflicting_columns(documents(spark, enumerate(texts)), "spans")
        )
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == reference_spans(text)


def test_rules_validate_digits_and_run_in_linear_time():
    text = "4111 1111 1111 1111, 4111 1111 1111 1112, 10.0.0.255, 10.0.0.256, +1 555 010 012, +1 555 010 01"
    assert [text[start:end] for _, start, end in find_rule_spans(text)] == text.split(
        ", "
    )[::2]
    assert find_rule_spans("a" * 10**6 + " @b.c " + "1" * 10**6) == []


def test_gradients_match_finite_differences_and_decoding_matches_brute_force():
    rng = np.random.default_rng(1)
    model = LstmCrf(
        *(
            rng.normal(weights, 0.3)
            for weights in LstmCrf.untrained(np.arange(5), 3, rng)
        )
    )
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))
    loss, gradients = model.loss_and_gradients(symbols, tags)
    for field, gradient in gradients._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_loss, _ = model._replace(
            **{field: getattr(model, field) + perturbation}
        ).loss_and_gradients(symbols, tags)
        assert perturbed_loss - loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )

    paths = list(product(range(3), repeat=4))
    losses = np.array(
        [
            model.loss_and_gradients(symbols[:, :1], np.array(path)[:, None])[0]
            for path in paths
        ]
    )
    assert np.exp(-losses).sum() == pytest.approx(1)
    assert tuple(model.decode(symbols)[:, 0]) == paths[losses.argmin()]


def test_tagger_detects_held_out_values_without_rules(tagger):
    rng = Random(2)
    cases = [
        (kind, random_text(rng, 20), generate_fake_pii(kind, rng))
        for kind in KINDS * 50
    ]
    actual = predict_spans(
        tagger,
        [f"{prefix} {value} {random_text(rng, 20)}" for _, prefix, value in cases],
    )
    expected = [
        [Span(kind, len(prefix) + 1, len(prefix) + 1 + len(value))]
        for kind, prefix, value in cases
    ]
    assert (
        np.mean(
            [
                actual_spans == expected_spans
                for actual_spans, expected_spans in zip(actual, expected)
            ]
        )
        >= 0.95
    )
    assert not any(predict_spans(tagger, [random_text(rng, 300) for _ in range(100)]))


def test_batch_predictions_match_individual_predictions(tagger):
    texts = [
        "(212) 555",
        "0147",
        "",
        "mo",
        "@ra.example",
        "10.0.0.1",
        "x" * 448,
        "1234567812345678",
    ]
    assert predict_spans(tagger, texts) == [
        predict_spans(tagger, [text])[0] for text in texts
    ]


def test_detects_spans_across_window_boundaries(tagger):
    value = "(212) 555-0147"
    words = random_text(Random(3), 8)
    text = f"{words} {value} ".ljust(97, "\n") * WINDOW_SIZE
    (spans,) = predict_spans(tagger, [text])
    assert [text[start:end] for _, start, end in spans] == [value] * WINDOW_SIZE


def test_tagger_supplements_rules_on_edge_case_rows(spark, tagger):
    long_text = random_text(Random(4), 60_000)
    mixed_text = "😀 bake mo@ra.example nura (212) 555-0147 seti 2024-01-05 vozu"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mixed_text),
        (None, mixed_text),
        (30, f"{long_text} 10.0.0.1"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "spans", "n_redacted")
    actual = pii.find_pii(input_df, tagger).collect()
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert list(map(tuple, row.base_spans)) == reference_spans(row.text or "")
        assert set(row.base_spans) <= set(row.spans)
        tagger_only_values = [
            row.text[span.start : span.end]
            for span in set(row.spans) - set(row.base_spans)
        ]
        assert tagger_only_values == ["(212) 555-0147"] * (row.doc_id is None)

    redacted = (
        pii.redact_pii(input_df, tagger)
        .select("doc_id", "text", "n_redacted")
        .collect()
    )
    expected_redacted = [
        (None, "😀 bake [EMAIL] nura [PHONE] seti 2024-01-05 vozu", 2)
    ] * 2 + [(30, f"{long_text} [IP]", 1)]
    assert_same_rows(
        redacted,
        [(n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)] + expected_redacted,
    )


def test_tagger_learns_custom_entity_type_from_labelled_spans(spark):
    rng, rows = Random(5), []
    invalid_spans = [
        None,
        ("pet", 0, 4),
        ("name", None, 4),
        ("name", -3, 400),
        ("name", 9, 2),
        ("name", 900, 999),
    ]
    for doc_id in range(300):
        prefix = f"{random_text(rng, 12).capitalize()} Dr. "
        name = random_text(rng, 2).title()
        span = ("name", len(prefix), len(prefix) + len(name))
        rows.append(
            (
                doc_id,
                f"{prefix}{name} {random_text(rng, 3)}. {random_text(rng, 9).capitalize()}",
                [span, *invalid_spans],
            )
        )
    schema = f"doc_id bigint, text string, spans {pii.SPANS_TYPE}"
    tagger = pii.fit_pii_tagger(
        create_small_df(spark, [*rows[:200], (None, None, None)], schema),
        further_kinds=["name"],
    )
    actual = dict(
        pii.redact_pii(create_small_df(spark, rows[200:], schema), tagger)
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: f"{text[:start]}[NAME]{text[end:]}"
        for doc_id, text, ((_, start, end), *_) in rows[200:]
    }
    assert len(actual.items() & expected.items()) >= 0.95 * len(expected)


def test_overlapping_spans_merge_into_one_placeholder():
    text = "to a@10.0.0.1 now"
    assert (
        len(find_rule_spans(text)) == 2
        and pii.redact_text(text, find_rule_spans(text)) == "to [EMAIL] now"
    )


def test_tagger_fitted_on_empty_input_adds_no_spans(spark):
    untrained_tagger = pii.fit_pii_tagger(pii.label_by_rules(documents(spark, [])))
    assert pii.find_pii(documents(spark, []), untrained_tagger).collect() == []
    (row,) = pii.find_pii(
        documents(spark, [(1, "mo@ra.example or (212) 555-0147")]), untrained_tagger
    ).collect()
    assert row.spans == row.base_spans == [("email", 0, 13)]


def test_query_preserves_base_spans(spark):
    texts = dict(read_table_rows("sf0.001", "documents", "doc_id", "text"))
    actual = pii_spans(spark, data_dir("sf0.001")).collect()
    assert len(actual) == len(texts)
    for row in actual:
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in base_spans) for kind in KINDS
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
