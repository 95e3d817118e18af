"""Text normalization expressions for fuzzy matching of names and addresses."""

from __future__ import annotations

import re
import unicodedata
from itertools import chain

_ACCENTED_LETTER_PATTERN = re.compile(r"LATIN SMALL LETTER ([A-Z]) WITH ")
_LATIN_LETTERS = map(chr, chain(range(0x00C0, 0x0250), range(0x1E00, 0x1F00)))
_BASE_LETTERS = {
    letter: match[1].lower()
    for letter in _LATIN_LETTERS
    if (match := _ACCENTED_LETTER_PATTERN.match(unicodedata.name(letter, "")))
}


def normalize_text(text: str) -> str:
    """Trim and lowercase the text; null if the result is empty."""
    return f"nullif(lower(trim({text})), '')"


def fold_to_alphanumeric(text: str) -> str:
    """Lowercase the text, strip accents (precomposed or combining) and keep only letters and digits."""
    unaccented = f"translate(lower({text}), '{''.join(_BASE_LETTERS)}', '{''.join(_BASE_LETTERS.values())}')"
    return rf"nullif(regexp_replace({unaccented}, r'[^\p{{L}}\p{{N}}]', ''), '')"


def deletion_variants(text: str) -> str:
    """Generate the text and its single-character deletions. Strings one edit apart always share a variant."""
    deletion_expr = f"concat(left({text}, place - 1), substr({text}, place + 1))"
    return f"array_distinct(transform(sequence(1, length({text}) + 1), place -> {deletion_expr}))"
