"""An SCD Type 1 table with one row per key and soft deletes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import date_literal, quoted_names
from tillhouse.history.store import HISTORY_DATABASE
from tillhouse.operators.screening import ROW_STRUCT, collapse_by_key
from tillhouse.operators.versions import source_column_exprs
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import VersionedTable
from tillhouse.tables import ORDERS, SourceTable

METADATA_COLUMNS = {
    "first_seen": "date",
    "last_seen": "date",
    "is_deleted": "boolean",
    "update_count": "int",
}


def upsert(
    target: DataFrame, load: DataFrame, table: SourceTable, load_date: date
) -> DataFrame:
    """Upsert the valid rows of ``load``. Keys without a valid row are soft-deleted and keep their last values."""
    incoming = (
        collapse_by_key(table.declared(load), table.key)
        .filter(f"{ROW_STRUCT} is not null")
        .withColumnRenamed(ROW_STRUCT, "new")
    )
    existing = target.selectExpr(
        *table.key,
        f"struct({quoted_names(table.attributes)}) as old",
        *METADATA_COLUMNS,
    )
    merged = existing.join(incoming, list(table.key), "full_outer").selectExpr(
        *table.key,
        f"coalesce(new, old) as {ROW_STRUCT}",
        f"coalesce(first_seen, {date_literal(load_date)}) as first_seen",
        f"if(new is null, last_seen, {date_literal(load_date)}) as last_seen",
        "new is null as is_deleted",
        "coalesce(update_count, 0) + if(old <> new, 1, 0) as update_count",
    )
    return merged.selectExpr(*source_column_exprs(table), *METADATA_COLUMNS)


class LatestRows:
    def __init__(self, lake: Lake, table: SourceTable):
        self.lake = lake
        self.table = table
        ddl = ", ".join(
            [
                table.ddl,
                *(
                    f"{name} {data_type}"
                    for name, data_type in METADATA_COLUMNS.items()
                ),
            ]
        )
        self.stored = VersionedTable(lake.root / "silver" / f"{table.name}_latest", ddl)

    def merge(
        self, load: DataFrame, load_date: date, copy_id: str | None = None
    ) -> None:
        """Upsert a load, unless it is older than the last applied load or has the same date and copy ID."""
        base = self.stored.latest()
        latest_date = base.notes.get("load", "")
        if load_date.isoformat() > latest_date or (
            load_date.isoformat() == latest_date and copy_id != base.notes.get("copy")
        ):
            merged = upsert(self.stored.read(base), load, self.table, load_date)
            self.stored.replace(merged, base, load=load_date.isoformat(), copy=copy_id)

    def read(self) -> DataFrame:
        return self.stored.read()

    def register(self) -> str:
        """Register the table as the SQL view ``snapshots.<table>_latest``."""
        return self.lake.register_view(
            HISTORY_DATABASE, f"{self.table.name}_latest", self.stored.as_sql()
        )


def orders_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all order loads and return each order's latest values, first and last seen dates, and soft-delete flag.

    ``update_count`` counts the loads that changed the order's values, including when a deleted order reappears
    with different values.
    """
    source = Extracts(spark, source_dir)
    orders = LatestRows(Lake.temporary(spark), ORDERS)
    for load_date in source.load_dates("orders"):
        orders.merge(source.load("orders", load_date), load_date)
    return orders.read()
