"""SQL expressions for validating, concatenating and hashing key columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tillhouse.functions.sql import quoted_names, quoted


def is_complete_key(key_cols: Sequence[str]) -> str:
    return (
        "(" + " and ".join(f"{quoted(column)} is not null" for column in key_cols) + ")"
    )


def key_text(key_cols: Sequence[str]) -> str:
    """Concatenate the key columns with '_', formatting dates as yyyy-MM-dd; null if any column is null."""
    return (
        "("
        + " || '_' || ".join(f"cast({quoted(column)} as string)" for column in key_cols)
        + ")"
    )


def hashed_key(key_cols: Sequence[str]) -> str:
    return f"sha1({key_text(key_cols)})"


def version_id(key_cols: Sequence[str], column_types: Mapping[str, str]) -> str:
    """Build a deterministic ID from the key and ``valid_from``. Strings are hex-encoded to avoid delimiter collisions.

    A version superseded on its first day also hashes its column values, so its ID differs from its successor's.
    """
    key_exprs = (
        (
            f"hex({quoted(column)})"
            if column_types[column] == "string"
            else f"cast({quoted(column)} as string)"
        )
        for column in key_cols
    )
    superseded_values = f"if(valid_to = valid_from, to_json(struct({quoted_names(column_types)})), null)"
    return f"md5(concat_ws('|', {', '.join(key_exprs)}, cast(valid_from as string), {superseded_values}))"
