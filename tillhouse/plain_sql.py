"""Reference SQL for each job's expected output, written for DuckDB so that tests can compare the results.

A job's SQL is stored next to its module in ``<job>.sql`` and reads the ``raw_<table>`` views. It may also use
``accepted_<table>``, ``current_<table>``, ``loads_<table>`` and ``versions_<table>``, which the templates
in ``sources`` define, and reference any other SQL file in the library by name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from tillhouse.tables import TABLES

PACKAGE_ROOT = Path(__file__).parent


def render_plain_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as one self-contained statement, or ``None`` if it has no SQL file."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return prepend_ctes(sql_path.read_text()) if sql_path.exists() else None


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:from|join)\s+\"?(\w+)", sql):
            if name in _load_cte_definitions() and name not in ctes:
                collect_ctes(_load_cte_definitions()[name])
                ctes[name] = f"{name} as (\n{_load_cte_definitions()[name]})"

    collect_ctes(statement)
    return (
        "with " + ",\n".join(ctes.values()) + f"\nselect * from (\n{statement})"
        if ctes
        else statement
    )


@cache
def _load_cte_definitions() -> dict[str, str]:
    """Load CTEs by name. A ``<kind>.sql`` template defines each ``<kind>_<table>`` and their union ``every_<kind>``."""
    definitions = {}
    for sql_path in PACKAGE_ROOT.glob("*/*.sql"):
        sql = sql_path.read_text()
        if "{table}" not in sql:
            definitions[sql_path.stem] = sql
            continue
        for name, table in TABLES.items():
            definitions[f"{sql_path.stem}_{name}"] = sql.format(
                table=name,
                key=", ".join(table.key),
                has_key=" and ".join(f"{column} is not null" for column in table.key),
                tracked=", ".join(table.tracked or table.attributes),
                tracked_names=list(table.tracked or table.attributes),
            )
        definitions[f"every_{sql_path.stem}"] = " union all ".join(
            f"from {sql_path.stem}_{name}" for name in TABLES
        )
    return definitions
