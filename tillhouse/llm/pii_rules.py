"""Rule-based PII detection: regexes and digit validation for emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind only lets a match begin at the start of a digit run, which keeps the search linear on long runs.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
OCTET = re.compile(r"0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str, check_cards: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    IP octets must be at most 255, phone numbers must have 10 to 15 digits, and card numbers must have 14 to 19 digits.
    Card numbers must also pass the Luhn check unless ``check_cards`` is false. Rejected matches are not rescanned.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in digits):
        spans += [
            Span("ip", *ip.span())
            for ip in IP.finditer(text)
            if all(map(OCTET.fullmatch, ip[0].split(".")))
        ]
        spans += [
            Span("card", *card.span())
            for card in CARD.finditer(text)
            if _is_card(card[0], check_cards)
        ]
        spans += [
            Span("phone", *phone.span())
            for phone in PHONE.finditer(text)
            if 10 <= digit_count(phone[0]) <= 15
        ]
    return sort_spans(spans)


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then in ``KINDS`` order with other kinds last."""
    return sorted(
        spans, key=lambda span: (span.start, (*KINDS, span.kind).index(span.kind))
    )


def digit_count(text: str) -> int:
    return sum(map(text.count, digits))


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning backwards from each domain. Trying every start offset would be quadratic."""
    prev_end = 0
    for domain in DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, prev_end := domain.end())


def _is_card(candidate: str, check_luhn: bool) -> bool:
    if len(candidate) < 14 or not 14 <= digit_count(candidate) <= 19:
        return False
    reversed_digits = [int(digit) for digit in reversed(DIGIT.findall(candidate))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return not check_luhn or (sum(reversed_digits[::2]) + doubled_sum) % 10 == 0
