"""Train and apply a character-level ``LstmCrf`` that detects PII spans in texts of any length."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from random import Random
from typing import NamedTuple
from zlib import crc32

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.lstm_crf import LstmCrf
from tillhouse.llm.pii_rules import DIGIT, KINDS, Span

# BIO tags are one byte each: 0 is outside any span, and entity type k uses 2k + 1 (begin) and 2k + 2 (inside).
MAX_ENTITY_TYPES = 127
# ASCII characters map to their code points, except that all digits map to "0". Non-ASCII characters share one id.
CHAR_ID_LOOKUP = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(129)], np.uint8
)

WINDOW_SIZE = 512
WINDOW_MARGIN = 32
WINDOWS_PER_BATCH = 512

EXCERPT_LENGTH = 96
EXCERPTS_PER_BATCH = 64
SPANS_PER_DOCUMENT = 4
TRAINING_STEPS = 400

# Alternative formats for each entity type, used to train the tagger on variants that the rules can't match.
FORMAT_AUGMENTATIONS: dict[str, list[Callable[[str], str]]] = {
    "email": [
        lambda value: value.replace("@", "[at]"),
        lambda value: value.replace("@", "(at)"),
        lambda value: value.replace("@", " [at] "),
        lambda value: value.replace("@", " @ "),
    ],
    "ip": [lambda value: value.replace(".", "[.]")],
    "card": [
        lambda value, sep=sep: sep.join(re.findall(".{1,4}", re.sub(r"\D", "", value)))
        for sep in " -."
    ],
    "phone": [
        lambda value: re.sub(r"^\+\d{1,3}[ .-]", "", value),
        lambda value: "-".join(re.findall(r"\d+", value)[-3:]),
        lambda value: value.replace("+", "00"),
    ],
}
# Non-PII number formats used as negative examples. 9 stands for a decimal digit and x for a hexadecimal digit.
NON_PII_TEMPLATES = (
    *(
        "9",
        "99",
        "999",
        "9999",
        "999999",
        "9.9",
        "9.9.9",
        "v9.99",
        "99.99",
        "9,999,999",
        "$999.99",
        "99%",
        "(9999)",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "99:99:99",
        "9999-9999",
        "999-999",
        "+9",
        "[99]",
        "x" * 8,
        "x" * 40,
    ),
)


class TaggedExcerpt(NamedTuple):
    """A text excerpt with one BIO tag per character."""

    text: str
    tags: bytes


class SpanTagger(NamedTuple):
    """A tagging ``network`` and the entity types (``kinds``) that its tags encode."""

    network: LstmCrf
    kinds: Sequence[str]


def predict_spans(tagger: SpanTagger, texts: Sequence[str]) -> list[list[Span]]:
    """Predict the spans in each text, without truncation.

    Each text is padded with spaces and split into overlapping windows that are decoded independently. Every character
    takes its tag from the window that gives it a margin of context on both sides. Spans are decoded from the merged
    tag sequence, so they can cross window boundaries. A window never covers more than one text.
    """
    stride = WINDOW_SIZE - 2 * WINDOW_MARGIN
    offsets = np.cumsum(
        [0, *(-(-max(len(text), 1) // stride) * stride for text in texts)]
    )
    char_ids = _encode_chars(
        "".join(
            " " * WINDOW_MARGIN + text.ljust(size + WINDOW_MARGIN)
            for text, size in zip(texts, np.diff(offsets))
        )
    )
    starts = np.arange(0, offsets[-1], stride)
    windows = sliding_window_view(char_ids, WINDOW_SIZE)[
        starts + 2 * WINDOW_MARGIN * np.searchsorted(offsets[1:], starts, "right")
    ]
    batches = np.array_split(windows, -(-len(windows) // WINDOWS_PER_BATCH))
    tags = np.concatenate(
        [
            tagger.network.decode(batch.T)[WINDOW_MARGIN:-WINDOW_MARGIN].T.ravel()
            for batch in batches
        ]
    )
    return [
        list(_decode_spans(tags[offset : offset + len(text)], tagger.kinds))
        for offset, text in zip(offsets, texts)
    ]


def sample_training_excerpts(
    text: str, spans: Sequence[Span], entity_types: Sequence[str]
) -> list[TaggedExcerpt]:
    """Sample training excerpts from a labelled text around a few spans, a random position and a digit, if any."""
    rng = Random(crc32(text.encode()))
    tags = bytearray(len(text))
    for span in spans:
        tags[span.start : span.end] = _encode_bio_tags(
            entity_types.index(span.kind), len(text[span.start : span.end])
        )
    centres = [
        (span.start + span.end) // 2
        for span in rng.sample(spans, min(len(spans), SPANS_PER_DOCUMENT))
    ]
    centres.append(rng.randint(0, len(text)))
    if digit_match := DIGIT.search(text, centres[-1]) or DIGIT.search(text):
        centres.append(digit_match.start())
    starts = [
        max(0, centre - EXCERPT_LENGTH // 2 + rng.randint(-12, 12))
        for centre in centres
    ]
    return [
        TaggedExcerpt(
            text[start : start + EXCERPT_LENGTH],
            bytes(tags[start : start + EXCERPT_LENGTH]),
        )
        for start in starts
    ]


def fit_tagger(
    excerpts: Sequence[TaggedExcerpt], entity_types: Sequence[str], seed: int = 0
) -> SpanTagger:
    """Train a tagger on positives, negatives with digits, and excerpts augmented with PII values or non-PII numbers.

    ``entity_types`` must start with the rule-based types. Values of custom types appear only in their original context,
    since the surrounding words may be what identifies them. If no excerpt has a span, the model learns to predict none.
    """
    rng = Random(seed)
    negatives = [excerpt for excerpt in excerpts if not any(excerpt.tags)] or [
        TaggedExcerpt("", b"")
    ]
    positives = [excerpt for excerpt in excerpts if any(excerpt.tags)]
    numeric_negatives = [excerpt for excerpt in negatives if DIGIT.search(excerpt.text)]
    custom_positives = [
        excerpt for excerpt in positives if max(excerpt.tags) > 2 * len(KINDS)
    ]
    values_by_type: dict[str, list[str]] = {}
    for excerpt in positives:
        for span in _decode_spans(np.frombuffer(excerpt.tags, np.uint8), entity_types):
            if (
                span.kind in KINDS
                and excerpt.tags[span.start] % 2
                and span.end < EXCERPT_LENGTH
            ):
                values_by_type.setdefault(span.kind, []).append(
                    excerpt.text[span.start : span.end]
                )

    def generate_positive() -> TaggedExcerpt:
        entity_type = rng.choice(list(values_by_type))
        value = rng.choice(values_by_type[entity_type])
        if entity_type == "email" and rng.random() < 0.5:
            value = _generate_email_address(rng.choice(negatives).text, rng)
        value = rng.choice([str, *FORMAT_AUGMENTATIONS[entity_type]])(value)
        return _insert_excerpt(
            rng.choice(negatives),
            TaggedExcerpt(
                value, _encode_bio_tags(entity_types.index(entity_type), len(value))
            ),
            rng,
        )

    def generate_negative() -> TaggedExcerpt:
        number = re.sub(
            "x", lambda _: rng.choice("0123456789abcdef"), rng.choice(NON_PII_TEMPLATES)
        )
        return _insert_excerpt(
            rng.choice(negatives), TaggedExcerpt(number, bytes(len(number))), rng
        )

    samplers = [
        generate_negative,
        generate_negative,
        lambda: rng.choice(numeric_negatives or negatives),
    ]
    samplers += [
        lambda: rng.choice(positives or negatives),
        *([generate_positive] * 4 if values_by_type else []),
    ]
    samplers += [lambda: rng.choice(custom_positives)] * 4 if custom_positives else []

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        batch = [rng.choice(samplers)() for _ in range(EXCERPTS_PER_BATCH)]
        char_ids = _encode_chars(
            "".join(excerpt.text.ljust(EXCERPT_LENGTH) for excerpt in batch)
        )
        tags = np.frombuffer(
            b"".join(excerpt.tags.ljust(EXCERPT_LENGTH, b"\0") for excerpt in batch),
            np.uint8,
        )
        return (
            char_ids.reshape(-1, EXCERPT_LENGTH).T,
            tags.reshape(-1, EXCERPT_LENGTH).T,
        )

    char_classes = np.array(
        [ord("a") if chr(char_id).isalpha() else char_id for char_id in CHAR_ID_LOOKUP],
        int,
    )
    if custom_positives:
        # Case is irrelevant to the rule-based types, but capitalization often marks the boundaries of a name.
        char_classes[ord("A") : ord("Z") + 1] = ord("A")
    network = LstmCrf.untrained(
        char_classes, 2 * len(entity_types) + 1, np.random.default_rng(seed)
    )
    network.fit(next_batch, TRAINING_STEPS if positives else TRAINING_STEPS // 10)
    return SpanTagger(network, entity_types)


def _encode_chars(text: str) -> np.ndarray:
    return CHAR_ID_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
    )


def _encode_bio_tags(type_index: int, length: int) -> bytes:
    begin_tag = 2 * type_index + 1
    return bytes([begin_tag, *[begin_tag + 1] * (length - 1)])[:length]


def _decode_spans(tags: np.ndarray, entity_types: Sequence[str]) -> Iterator[Span]:
    """Decode BIO tags into spans. If windows disagree on a span's entity type, use a majority vote of its tags."""
    positions = np.flatnonzero(tags)
    if len(positions):
        for run in np.split(
            positions,
            np.flatnonzero((np.diff(positions) > 1) | (tags[positions[1:]] % 2 == 1))
            + 1,
        ):
            yield Span(
                entity_types[np.bincount((tags[run] - 1) // 2).argmax()],
                int(run[0]),
                int(run[-1]) + 1,
            )


def _generate_email_address(text: str, rng: Random) -> str:
    """Build an email address from words in ``text``, so the tagger learns the format instead of memorizing domains."""
    words = re.findall("[a-z]+", text) or ["a"]
    local_part, domain = (
        ".".join(rng.choices(words, k=rng.randint(1, 2))) for _ in range(2)
    )
    return f"{local_part}@{domain}.{rng.choice(words)[:3]}"


def _insert_excerpt(
    context: TaggedExcerpt, excerpt: TaggedExcerpt, rng: Random
) -> TaggedExcerpt:
    """Insert ``excerpt`` between two words of ``context``, or at its start or end, with random separators around it."""
    position = max(
        context.text.rfind(
            " ", 0, rng.randint(0, max(EXCERPT_LENGTH - len(excerpt.text) - 8, 0))
        ),
        0,
    )
    prefix = context.text[:position]
    suffix = context.text[position:].lstrip() if rng.random() < 0.9 else ""
    prefix += rng.choice([" ", " ", " ", "\n", ": ", " ("])
    text = (
        prefix
        + excerpt.text
        + rng.choice([" ", " ", " ", "\n", ". ", ".\n", ", ", ") "])
        + suffix
    )
    return TaggedExcerpt(
        text[:EXCERPT_LENGTH], (bytes(len(prefix)) + excerpt.tags)[:EXCERPT_LENGTH]
    )
