"""Helpers for rendering Spark SQL identifiers, literals and expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_names(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    return f"cast(array({', '.join(map(text_literal, values))}) as array<string>)"


def date_literal(day: date | None) -> str:
    return "cast(null as date)" if day is None else f"date'{day.isoformat()}'"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``agg`` or ``select`` from ``name="SQL expression"`` arguments."""
    return [
        expr(f"{expression} as {quoted(name)}")
        for name, expression in expressions.items()
    ]


def differing_columns(left: str, right: str, columns: Iterable[str]) -> str:
    """Return SQL for the comma-separated names of fields that differ between two structs, using null-safe equality."""
    diff_exprs = (
        f"if({left}.{quoted(column)} <=> {right}.{quoted(column)}, null, {text_literal(column)})"
        for column in columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"
