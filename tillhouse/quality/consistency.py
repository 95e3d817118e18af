"""Reconciliation and referential integrity checks for the current sales lines."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import REVENUE, sum_or_zero
from tillhouse.functions.sql import differing_columns, quoted_names, named_columns
from tillhouse.inputs import read_current_rows, open_tables
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.joins import skew_aware_join, star_join
from tillhouse.storage.frames import union_by_name
from tillhouse.tables import LINE_KEY, ORDERS, ORDER_ROWS, SALES


class ForeignKey(NamedTuple):
    """The join key expressions for a sales line (``pointer``) and the dimension it references (``answer``)."""

    pointer: str
    answer: str


DIMENSION_FOREIGN_KEYS = {
    "customer": ForeignKey("customer_key", "customer_key"),
    "product": ForeignKey("product_key", "product_key"),
    "store": ForeignKey("store_key", "store_key"),
    "date": ForeignKey("unix_date(order_date)", "unix_date(calendar_date)"),
}
LOOKUP_OUTCOMES = ("null_reference", "unknown", "multiple", "matched")
RATE_TOLERANCE = "0.01"


def sales_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lines that differ between the sales table and the order headers and details, and headers without lines.

    ``problem`` is 'missing_in_sales', 'missing_in_order_rows', 'missing_header' or 'mismatch', in that order of
    precedence, or 'no_lines' for a header. A mismatch also lists the differing columns.
    """
    source = open_tables(spark, source_dir)
    sales, orders, order_rows = source.current_of("sales", "orders", "order_rows")
    shared_columns = [
        column
        for column in SALES.attributes
        if column in ORDERS.attributes + ORDER_ROWS.attributes
    ]
    sales_lines = sales.selectExpr(
        *LINE_KEY, f"struct({quoted_names(shared_columns)}) as sold"
    )
    details = order_rows.selectExpr(
        *LINE_KEY, f"struct({quoted_names(ORDER_ROWS.attributes)}) as detail"
    )
    headers = orders.selectExpr(
        "order_key", f"struct({quoted_names(ORDERS.attributes)}) as header"
    )

    order_fields = ", ".join(
        f"{'header' if name in ORDERS.columns else 'detail'}.{name}"
        for name in shared_columns
    )
    order_keys = union_by_name(
        source.latest(table).select("order_key") for table in ("sales", "order_rows")
    )
    lines = sales_lines.join(details, list(LINE_KEY), "full_outer")
    discrepancies = (
        skew_aware_join(
            lines, headers, "order_key", LINE_KEY, "left", census=order_keys
        )
        .selectExpr(
            *LINE_KEY,
            "sold",
            f"struct({order_fields}) as ordered",
            "case when sold is null then 'missing_in_sales' when detail is null then 'missing_in_order_rows' "
            "when header is null then 'missing_header' end as absence",
        )
        .filter("absence is not null or sold <> ordered")
        .selectExpr(
            *LINE_KEY,
            "coalesce(absence, 'mismatch') as problem",
            f"if(absence is null, {differing_columns('sold', 'ordered', shared_columns)}, null) as differing_columns",
        )
    )
    headers_without_sales = headers.join(
        sales.select("order_key").distinct(), "order_key", "left_anti"
    )
    headers_without_lines = headers_without_sales.join(
        order_rows.select("order_key").distinct(), "order_key", "left_anti"
    )
    return union_by_name(
        [
            discrepancies,
            headers_without_lines.selectExpr("order_key", "'no_lines' as problem"),
        ]
    )


def sales_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the lines and revenue that an inner join to each dimension would keep, silently drop or duplicate.

    Orders and foreign key values are counted separately: two distinct counts at once would triple the shuffle.
    """
    sales, *dimensions = read_current_rows(
        spark, source_dir, "sales", *DIMENSION_FOREIGN_KEYS
    )
    lines = _with_lookup_outcomes(
        sales, dict(zip(DIMENSION_FOREIGN_KEYS, dimensions, strict=True))
    )
    stack_args = ", ".join(
        f"'{name}', {name}_outcome, {name}_value" for name in DIMENSION_FOREIGN_KEYS
    )
    totals = (
        lines.selectExpr(
            "amount",
            f"stack({len(DIMENSION_FOREIGN_KEYS)}, {stack_args}) as (dimension_name, outcome, value)",
        )
        .groupBy("dimension_name", "outcome")
        .agg(
            *named_columns(
                line_count="count(*)",
                value_count="count(distinct value)",
                revenue=sum_or_zero("amount"),
            )
        )
    )
    return totals.join(
        _count_orders_by_outcome(lines), ["dimension_name", "outcome"]
    ).select(
        "dimension_name",
        "outcome",
        "line_count",
        "order_count",
        "value_count",
        "revenue",
    )


def _with_lookup_outcomes(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each line with its ``amount`` and, per dimension, its foreign key value and lookup outcome."""
    lines = sales.selectExpr(
        *LINE_KEY,
        f"{REVENUE} as amount",
        *(
            f"bigint({foreign_key.pointer}) as {name}_value"
            for name, foreign_key in DIMENSION_FOREIGN_KEYS.items()
        ),
    )
    key_counts = {
        f"{name}_value": df.selectExpr(
            f"bigint({DIMENSION_FOREIGN_KEYS[name].answer}) as {name}_value"
        )
        .groupBy(f"{name}_value")
        .agg(*named_columns(**{f"{name}_rows": "count(*)"}))
        for name, df in dimensions.items()
    }
    outcome_exprs = (
        f"case when {name}_value is null then 'null_reference' when {name}_rows is null then 'unknown' "
        f"when {name}_rows > 1 then 'multiple' else 'matched' end as {name}_outcome"
        for name in dimensions
    )
    return star_join(lines, key_counts, LINE_KEY, "left").selectExpr(
        "*", *outcome_exprs
    )


def _count_orders_by_outcome(lines: DataFrame) -> DataFrame:
    """Count distinct orders per dimension and outcome, using a bitmask so that each order is shuffled only once."""
    bit_positions = list(enumerate(product(DIMENSION_FOREIGN_KEYS, LOOKUP_OUTCOMES)))
    bitmask = " | ".join(
        f"if({name}_outcome = '{outcome}', {1 << bit}, 0)"
        for bit, (name, outcome) in bit_positions
    )
    count_exprs = ", ".join(
        f"struct('{name}' as dimension_name, '{outcome}' as outcome, sum(getbit(bits, {bit})) as order_count)"
        for bit, (name, outcome) in bit_positions
    )
    orders = lines.groupBy("order_key").agg(*named_columns(bits=f"bit_or({bitmask})"))
    return orders.agg(*named_columns(counts=f"array({count_exprs})")).selectExpr(
        "inline(counts)"
    )


def exchange_rate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales lines whose exchange rate is missing, is over 1% off the reference rate, or has no reference rate.

    The reference is the latest positive daily rate from USD on or before the order date, however old. ``problem`` is
    'no_reference', 'missing' or 'deviates', whichever applies first.
    """
    sales, rates = read_current_rows(spark, source_dir, "sales", "currency_exchange")
    reference_rates = rates.filter(
        "from_currency = 'USD' and exchange_rate > 0"
    ).selectExpr(
        "to_currency as currency_code", "rate_date", "exchange_rate as expected_rate"
    )
    lines = sales.selectExpr(
        *LINE_KEY, "order_date", "currency_code", "exchange_rate as line_rate"
    )
    problem_expr = (
        "case when expected_rate is null then 'no_reference' when line_rate is null then 'missing' "
        f"when abs(line_rate - expected_rate) > {RATE_TOLERANCE} * expected_rate then 'deviates' end"
    )
    return (
        as_of_join(
            lines,
            reference_rates,
            ["currency_code"],
            "order_date",
            "rate_date",
            LINE_KEY,
        )
        .selectExpr(
            *LINE_KEY,
            "currency_code",
            "line_rate",
            "rate_date",
            "expected_rate",
            f"{problem_expr} as problem",
        )
        .filter("problem is not null")
    )
