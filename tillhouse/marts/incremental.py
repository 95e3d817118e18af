"""Incremental refresh of the sales mart using deltas from each day's changed orders.

Sums can be adjusted per line, but a distinct order count can only be adjusted per order. If any line changes,
directly or through its product, store or date, the whole order's previous contribution is subtracted and its
current one is added. Unaffected orders are not joined or shuffled, and unaffected mart rows are not re-aggregated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillhouse.functions.money import COST, MARGIN, REVENUE
from tillhouse.functions.sql import date_literal, quoted_names, named_columns
from tillhouse.history.snapshots import catch_up
from tillhouse.history.store import History
from tillhouse.marts.definitions import (
    MARGIN_RATE,
    MONTH_COLUMNS,
    PRODUCT_COLUMNS,
    SALES_GRAIN,
    STORE_COLUMNS,
)
from tillhouse.marts.publish import MARTS, MART_DATABASE, SALES_MART
from tillhouse.operators.joins import star_join
from tillhouse.operators.novelty import prefilter_by_keys
from tillhouse.operators.versions import valid_on
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialized
from tillhouse.storage.versioned import PARTITION_COLUMN, TableCommit, VersionedTable
from tillhouse.tables import LINE_KEY, TABLES

MART_NAME = "mart_sales_incremental"
INPUT_TABLES = MARTS[SALES_MART].inputs
MEASURE_EXPRS = {
    "quantity": "quantity",
    "revenue": REVENUE,
    "cost": COST,
    "margin": MARGIN,
}
# A total is null if all its inputs are null, so each sum is stored with its count of non-null lines.
AGGREGATE_TYPES = {
    "orders": "bigint",
    **{
        name: "bigint" if name == "quantity" else "decimal(38,4)"
        for name in MEASURE_EXPRS
    },
    **{f"{name}_lines": "bigint" for name in MEASURE_EXPRS},
}
INPUT_TYPES = {
    name: dtype
    for table in INPUT_TABLES
    for name, dtype in TABLES[table].columns.items()
}
STORED_COLUMNS = (
    {name: INPUT_TYPES[name] for name in SALES_GRAIN}
    | AGGREGATE_TYPES
    | {"last_changed": "date"}
)
MONTH_PARTITION_EXPR = f"concat(coalesce(calendar_year, 0), '-', coalesce(month_number, 0)) as {PARTITION_COLUMN}"


class IncrementalSalesMart:
    """The sales mart with a ``last_changed`` column, partitioned by month."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.histories = [History(lake, TABLES[table]) for table in INPUT_TABLES]
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in STORED_COLUMNS.items())
        self.stored = VersionedTable(lake.root / "gold" / MART_NAME, ddl)

    def refresh(self, as_of: date) -> None:
        """Update the mart to match a full rebuild on ``as_of``. Unchanged month partitions aren't rewritten.

        Refreshing for the same or an earlier date is a no-op. However, if a late or corrected load has changed the
        inputs the mart was built from, a refresh for the same or a later date recomputes all orders.
        """
        base_commit = self.stored.latest()
        previous_date = (
            date.fromisoformat(base_commit.notes["day"])
            if base_commit.number
            else date.min
        )
        applied_loads = [history.copy_ids() for history in self.histories]
        base_is_valid = base_commit.notes.get("loads") == _get_loads_as_of(
            applied_loads, previous_date
        )
        if as_of < previous_date or (as_of == previous_date and base_is_valid):
            return
        metadata = {
            "day": as_of.isoformat(),
            "loads": _get_loads_as_of(applied_loads, as_of),
        }
        if not base_commit.number:
            initial_df = self._all_orders(as_of).selectExpr(
                "*", f"{date_literal(as_of)} as last_changed", MONTH_PARTITION_EXPR
            )
            self.stored.replace_parts(
                base_commit,
                [],
                initial_df.hint("rebalance", PARTITION_COLUMN),
                **metadata,
            )
            return
        with materialized(
            self._changes(previous_date, as_of)
            if base_is_valid
            else self._recount(base_commit, as_of)
        ) as deltas:
            months = [
                row[0]
                for row in deltas.selectExpr(MONTH_PARTITION_EXPR).distinct().collect()
            ]
            self.stored.replace_parts(
                base_commit,
                months,
                _apply_deltas(self.stored.read(base_commit, months), deltas, as_of),
                **metadata,
            )

    def register(self) -> str:
        """Register the view ``marts.mart_sales_incremental``, which hides the internal aggregate columns."""
        totals_query = f"select *, {_totals_struct_expr('{}')} as totals from ({self.stored.as_sql()})"
        statement = f"select {quoted_names(SALES_GRAIN)}, totals.*, {MARGIN_RATE}, last_changed from ({totals_query})"
        return self.lake.register_view(MART_DATABASE, MART_NAME, statement)

    def read(self) -> DataFrame:
        return self.lake.spark.table(self.register())

    def _changes(self, previous_date: date, as_of: date) -> DataFrame:
        """Compute deltas for orders with an opened or closed line version, or a changed dimension attribute."""
        sales, dimensions = self._inputs(previous_date, as_of)
        affected_lines = [
            sales.filter(
                f"valid_from > {date_literal(previous_date)} or valid_to <= {date_literal(as_of)}"
            )
        ]
        changed_dims = {
            key: dimension.filter(f"{key}_before <> {key}_now")
            for key, dimension in dimensions.items()
        }
        counts = union_by_name(
            df.select(lit(key).alias("key"), F.count("*"))
            for key, df in changed_dims.items()
        )
        affected_lines += [
            prefilter_by_keys(sales, changed_dims[key], [key])
            for key, count in counts.collect()
            if count
        ]
        order_keys = union_by_name(
            lines.select("order_key") for lines in affected_lines
        )
        return _compute_deltas(
            _build_weighted_lines(
                prefilter_by_keys(sales, order_keys, ["order_key"]),
                dimensions,
                previous_date,
                as_of,
            )
        )

    def _all_orders(self, as_of: date) -> DataFrame:
        return _compute_deltas(
            _build_weighted_lines(*self._inputs(date.min, as_of), date.min, as_of)
        )

    def _recount(self, base_commit: TableCommit, as_of: date) -> DataFrame:
        """Return deltas that reverse all stored aggregates and add those recomputed for ``as_of``."""
        reversals = self.stored.read(base_commit).selectExpr(
            *SALES_GRAIN, *(f"-{name} as {name}" for name in AGGREGATE_TYPES)
        )
        return self._all_orders(as_of).unionByName(reversals)

    def _inputs(
        self, previous_date: date, as_of: date
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return sales versions covering both dates, and dimensions by join key with valid row counts for each date.

        Dimension versions are grouped by the attributes the mart exposes, so a price change affects no orders.
        """
        sales, products, stores, calendar = (
            history.versions(lasting_after=previous_date).filter(
                f"valid_from <= {date_literal(as_of)}"
            )
            for history in self.histories
        )
        predicates = _validity_predicates(previous_date, as_of)

        def count_valid_versions(
            versions: DataFrame, key: str, *attributes: str
        ) -> DataFrame:
            counts = {
                f"{key}_{suffix}": f"count_if({is_valid})"
                for suffix, is_valid in predicates.items()
            }
            return versions.groupBy(key, *attributes).agg(*named_columns(**counts))

        return sales, {
            "product_key": count_valid_versions(
                products, "product_key", *PRODUCT_COLUMNS
            ),
            "store_key": count_valid_versions(stores, *STORE_COLUMNS),
            "order_date": count_valid_versions(
                calendar.withColumnRenamed("calendar_date", "order_date"),
                "order_date",
                *MONTH_COLUMNS,
            ),
        }


def _get_loads_as_of(
    applied_loads: list[dict[date, str | None]], as_of: date
) -> list[str]:
    """Return each history table's latest load date on or before ``as_of``, with its source copy id."""
    loads = (
        max((load for load in copy_ids if load <= as_of), default=date.min)
        for copy_ids in applied_loads
    )
    return [
        f"{load} {copy_ids.get(load)}"
        for load, copy_ids in zip(loads, applied_loads, strict=True)
    ]


def _validity_predicates(previous_date: date, as_of: date) -> dict[str, str]:
    return {
        "before": valid_on(date_literal(previous_date)),
        "now": valid_on(date_literal(as_of)),
    }


def _build_weighted_lines(
    sales: DataFrame, dimensions: dict[str, DataFrame], previous_date: date, as_of: date
) -> DataFrame:
    """Join each line to every group it belongs to on either date, weighted by its multiplicity on each date."""
    weights = (
        f"int({is_valid}) * {' * '.join(f'{key}_{suffix}' for key in dimensions)} as weight_{suffix}"
        for suffix, is_valid in _validity_predicates(previous_date, as_of).items()
    )
    return star_join(sales, dimensions, LINE_KEY).selectExpr(
        *LINE_KEY, *SALES_GRAIN, "quantity", "net_price", "unit_cost", *weights
    )


def _compute_deltas(lines: DataFrame) -> DataFrame:
    """Compute aggregate deltas per group. ``lines`` must include every line of the affected orders."""
    weight_delta = "(weight_now - weight_before)"
    order_deltas = lines.groupBy(*SALES_GRAIN, "order_key").agg(
        *named_columns(
            orders="bigint(sum(weight_now) > 0) - bigint(sum(weight_before) > 0)",
            **{
                name: f"coalesce(sum({weight_delta} * {expr}), 0)"
                for name, expr in MEASURE_EXPRS.items()
            },
            **{
                f"{name}_lines": f"sum(if({expr} is null, 0, {weight_delta}))"
                for name, expr in MEASURE_EXPRS.items()
            },
        )
    )
    deltas = order_deltas.groupBy(*SALES_GRAIN).agg(
        *named_columns(**{name: f"sum({name})" for name in AGGREGATE_TYPES})
    )
    return deltas.filter(" or ".join(f"{name} <> 0" for name in AGGREGATE_TYPES))


def _apply_deltas(existing_df: DataFrame, deltas: DataFrame, as_of: date) -> DataFrame:
    """Merge deltas into existing rows. Drop groups with no orders, and keep ``last_changed`` if totals are unchanged.

    Unaffected rows are copied through, without a shuffle if the deltas are small enough to broadcast.
    """
    totals_unchanged = f"{_totals_struct_expr('sum({})')} = {_totals_struct_expr('sum({}) filter (where last_changed is not null)')}"
    existing_df = existing_df.withColumn("_group", struct(*SALES_GRAIN))
    affected_groups = deltas.select(struct(*SALES_GRAIN).alias("_group"))
    updated_df = (
        existing_df.join(affected_groups, "_group", "left_semi")
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*SALES_GRAIN)
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in AGGREGATE_TYPES},
                last_changed=f"if({totals_unchanged}, max(last_changed), {date_literal(as_of)})",
            )
        )
        .filter("orders > 0")
    )
    unaffected_df = existing_df.join(affected_groups, "_group", "left_anti").drop(
        "_group"
    )
    return unaffected_df.selectExpr("*", MONTH_PARTITION_EXPR).unionByName(
        updated_df.selectExpr("*", MONTH_PARTITION_EXPR).hint(
            "rebalance", PARTITION_COLUMN
        )
    )


def _totals_struct_expr(template: str) -> str:
    """Build a SQL struct of the mart's totals. ``template`` formats an aggregate's name into its value expression."""
    sums = (
        f"if({template.format(f'{name}_lines')} > 0, {template.format(name)}, null) as total_{name}"
        for name in MEASURE_EXPRS
    )
    return f"struct({template.format('orders')} as total_orders, {', '.join(sums)})"


def mart_sales_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the sales mart incrementally for each load date, and return it with the date each row last changed."""
    source = Extracts(spark, source_dir)
    lake = Lake.temporary(spark)
    catch_up(source, lake, INPUT_TABLES)
    mart = IncrementalSalesMart(lake)
    for load_date in source.all_load_dates(INPUT_TABLES):
        mart.refresh(load_date)
    return mart.read()
