"""Detect and redact PII using rules for standard formats, supplemented by a trained span tagger."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillhouse.llm.documents import document_key
from tillhouse.llm.learning import bounded_sample
from tillhouse.llm.pii_rules import (
    KINDS,
    Span,
    digit_count,
    sort_spans,
    find_rule_spans,
)
from tillhouse.llm.span_tagger import (
    MAX_ENTITY_TYPES,
    TaggedExcerpt,
    SpanTagger,
    sample_training_excerpts,
    fit_tagger,
    predict_spans,
)
from tillhouse.llm.workers import with_computed_columns
from tillhouse.storage.scratch import materialize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# Checks that a predicted span must pass if its entity type is also covered by the rules.
PLAUSIBLE_DIGIT_COUNTS = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(10, 18),
}
PLAUSIBLE_PATTERNS = {
    "email": re.compile(r"\S+ ?(?:@|[\[(]at[\])]) ?\S+\.\S+"),
    "ip": re.compile(r"[0-9]{1,3}(?:[\[(]\.[\])][0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9][0-9 .-]+[0-9]"),
    "phone": re.compile(r"[+(0-9][0-9 ().-]+[0-9]"),
}
MAX_SPAN_LENGTH = 254


def fit_pii_tagger(
    labelled_df: DataFrame, sample_size: int = 10_000, further_kinds: Sequence[str] = ()
) -> SpanTagger:
    """Train a tagger on up to ``sample_size`` documents labelled with PII ``spans`` (``kind``, ``start``, ``end``).

    The tagger learns the rule-based entity types plus any ``further_kinds``, such as names. Spans are ignored if they
    have another type, are empty, contain a null or have a negative start. A null list is treated as empty. Each
    document contributes up to six excerpts of under 100 characters, and only those are collected to the driver.
    """
    kinds = tuple(dict.fromkeys([*KINDS, *further_kinds]))
    if len(kinds) > MAX_ENTITY_TYPES:
        raise ValueError(f"a tagger can tell at most {MAX_ENTITY_TYPES} kinds apart")

    def extract_excerpts(
        texts: list[bytes], spans: list[list[dict] | None]
    ) -> Iterator[tuple[list[TaggedExcerpt]]]:
        for text, doc_spans in zip(texts, spans, strict=True):
            yield (
                sample_training_excerpts(
                    text.decode(errors="replace"),
                    _to_valid_spans(doc_spans, kinds),
                    kinds,
                ),
            )

    sample_df = bounded_sample(
        labelled_df.select("doc_id", "text", "spans"), sample_size, document_key()
    )
    df = with_computed_columns(
        sample_df,
        ["text", "spans"],
        extract_excerpts,
        "cut array<struct<text: string, tags: binary>>",
        ["text"],
    )
    return fit_tagger(
        sorted(
            TaggedExcerpt(**row)
            for row in df.selectExpr("inline(cut)").toArrow().to_pylist()
        ),
        kinds,
    )


def label_by_rules(documents: DataFrame, sample_size: int = 10_000) -> DataFrame:
    """Sample an unlabelled corpus and add rule-based matches as its ``spans`` labels.

    The Luhn check is skipped because a mistyped card number is still PII.
    """
    sample_df = bounded_sample(
        documents.select("doc_id", "text"), sample_size, document_key()
    )

    def label(texts: list[bytes]) -> list[tuple[list[Span]]]:
        return [
            (find_rule_spans(text.decode(errors="replace"), check_cards=False),)
            for text in texts
        ]

    return materialize(
        with_computed_columns(sample_df, ["text"], label, f"spans {SPANS_TYPE}")
    )


def find_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``base_spans`` (rule matches) and ``spans`` (rule matches plus tagger predictions that don't overlap them).

    Both detectors scan the full text. Spans use code point offsets with an exclusive end, and are sorted by start and
    then kind. Null or empty text has no spans. All rows, including duplicates, are processed without a shuffle, and
    only the tagger's weights are sent to the tasks. Empty input returns no rows, and existing output columns are
    overwritten.
    """
    return with_computed_columns(
        documents,
        ["text"],
        lambda texts: _detect_spans(tagger, _decode_texts(texts)),
        f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def redact_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``, and add ``n_redacted``.

    Overlapping spans are merged into one placeholder. Text without spans, including null, is left unchanged.
    """

    def redact(texts: list[bytes]) -> Iterator[tuple]:
        decoded = _decode_texts(texts)
        for text, (_, spans) in zip(
            decoded, _detect_spans(tagger, decoded), strict=True
        ):
            yield ((redact_text(text, spans), len(spans)) if spans else None,)

    redacted_df = with_computed_columns(
        documents, ["text"], redact, "n_redacted struct<text: string, spans: bigint>"
    )
    redaction = redacted_df["n_redacted"]
    return redacted_df.withColumns(
        {
            "text": coalesce(redaction["text"], "text"),
            "n_redacted": coalesce(redaction["spans"], lit(0)),
        }
    )


def redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_spans(
    tagger: SpanTagger, texts: list[str]
) -> Iterator[tuple[list[Span], list[Span]]]:
    for text, predicted in zip(texts, predict_spans(tagger, texts), strict=True):
        rule_spans, covered = find_rule_spans(text), bytearray(len(text))
        for _, start, end in rule_spans:
            covered[start:end] = b"\1" * (end - start)
        accepted = [
            span
            for span in predicted
            if not any(covered[span.start : span.end]) and _is_plausible(text, span)
        ]
        yield rule_spans, sort_spans(rule_spans + accepted)


def _is_plausible(text: str, span: Span) -> bool:
    """Return whether a span has a plausible format for its kind and is not part of a longer word or number."""
    value = text[span.start : span.end]
    pattern = PLAUSIBLE_PATTERNS.get(span.kind)
    if pattern and (len(value) > MAX_SPAN_LENGTH or not pattern.fullmatch(value)):
        return False
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    digit_count_ok = (
        span.kind not in PLAUSIBLE_DIGIT_COUNTS
        or digit_count(value) in PLAUSIBLE_DIGIT_COUNTS[span.kind]
    )
    return digit_count_ok and not any(map(str.isalnum, adjacent_chars))


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _to_valid_spans(rows: list[dict] | None, kinds: Sequence[str]) -> list[Span]:
    spans = (Span(row["kind"], row["start"], row["end"]) for row in rows or [] if row)
    return [
        span
        for span in spans
        if None not in span and span.kind in kinds and 0 <= span.start < span.end
    ]
