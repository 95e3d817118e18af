"""Define column-level data quality rules and evaluate them in one scan per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_columns, quoted, string_array, text_literal
from tillhouse.storage.frames import union_by_name
from tillhouse.tables import LOAD_DATE

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

FINDING_COLUMNS = (LOAD_DATE, "rule", "bad_value", "tolerated")
VIOLATION_PREDICATE = "row_count > tolerated"


@dataclass(frozen=True)
class Rule:
    """A data quality rule on one column. Nulls pass ``unique`` and ``accepted_values``; strings must match exactly."""

    table: str
    column: str
    name: str
    values: tuple[str, ...] = ()

    def is_suspect(self) -> str:
        """Return a SQL predicate matching the rows that could violate this rule."""
        column = quoted(self.column)
        if self.name == NOT_NULL:
            return f"{column} is null"
        if self.name == UNIQUE:
            return f"{column} is not null"
        if self.name == ACCEPTED_VALUES:
            return (
                f"string({column}) not in ({', '.join(map(text_literal, self.values))})"
            )
        raise ValueError(f"unknown rule {self.name}")

    @property
    def tolerated(self) -> int:
        """The maximum number of rows allowed per load for each value matching ``is_suspect``."""
        return 1 if self.name == UNIQUE else 0


def _primary_key_rules(table: str, column: str) -> tuple[Rule, Rule]:
    return Rule(table, column, NOT_NULL), Rule(table, column, UNIQUE)


RULES = (
    Rule("currency_exchange", "exchange_rate", NOT_NULL),
    *_primary_key_rules("customer", "customer_key"),
    Rule("customer", "gender", ACCEPTED_VALUES, ("male", "female")),
    *_primary_key_rules("date", "calendar_date"),
    *(
        Rule("order_rows", column, NOT_NULL)
        for column in ("order_key", "line_number", "quantity")
    ),
    *_primary_key_rules("orders", "order_key"),
    *_primary_key_rules("product", "product_key"),
    *(
        Rule("sales", column, NOT_NULL)
        for column in ("order_key", "line_number", "quantity")
    ),
    *_primary_key_rules("store", "store_key"),
)


def findings(
    df: DataFrame, table: str, rules: Sequence[Rule], *extra_exprs: str
) -> DataFrame:
    """Return one row per raw row and rule on ``table``; the ``rule`` column is the index into ``rules``.

    ``bad_value`` and ``tolerated`` are null unless ``is_suspect`` matches, so other rows reduce to one count map-side.
    """
    check_exprs = [
        f"{i}, if({rule.is_suspect()}, string({quoted(rule.column)}), null), "
        f"if({rule.is_suspect()}, {rule.tolerated}, null)"
        for i, rule in enumerate(rules)
        if rule.table == table
    ]
    stack_expr = f"stack({len(check_exprs)}, {', '.join(check_exprs)}) as (rule, bad_value, tolerated)"
    return df.selectExpr(LOAD_DATE, stack_expr, *extra_exprs)


def count_findings(
    extracts: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Count the rows per finding in the given tables, which may be streaming DataFrames."""
    tables_with_rules = {rule.table for rule in rules}
    findings_df = union_by_name(
        findings(df, table, rules)
        for table, df in extracts.items()
        if table in tables_with_rules
    )
    return findings_df.groupBy(*FINDING_COLUMNS).agg(
        *named_columns(row_count="count(*)")
    )


def summarize_findings(finding_counts: DataFrame) -> DataFrame:
    """Aggregate per load and rule. ``failures`` counts rows for ``not_null`` and distinct values otherwise."""
    return finding_counts.groupBy(LOAD_DATE, "rule").agg(
        *named_columns(
            checked_rows="sum(row_count)",
            failures=f"sum(if({VIOLATION_PREDICATE}, if(bad_value is null, row_count, 1), 0))",
        )
    )


def with_rule_metadata(
    results: DataFrame, rules: Sequence[Rule], *columns: str
) -> DataFrame:
    """Replace each rule index with the rule's table, column and name."""

    def build_lookup_expr(field: str) -> str:
        return f"{string_array(getattr(rule, field) for rule in rules)}[rule]"

    return results.selectExpr(
        f"{build_lookup_expr('table')} as table_name",
        LOAD_DATE,
        f"{build_lookup_expr('column')} as column_name",
        f"{build_lookup_expr('name')} as rule_name",
        *columns,
    )
