"""Rebuild marts from the current records in their history tables and register them in the catalog."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.history.snapshots import catch_up
from tillhouse.history.store import History
from tillhouse.marts import definitions
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import DEFAULT_PARTITION, VersionedTable
from tillhouse.tables import TABLES

MART_DATABASE = "marts"
PREVIEW_ROWS = 5


class Mart(NamedTuple):
    """``build`` takes the current records of ``inputs``. The sum of ``control_column`` is logged per run."""

    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    control_column: str


CUSTOMER_MART = "mart_customer_segmentation"
DELIVERY_MART = "mart_delivery_logistics"
SALES_MART = "mart_sales_performance"
MARTS = {
    CUSTOMER_MART: Mart(
        ("sales", "customer"), definitions.customer_segmentation, "total_spend"
    ),
    DELIVERY_MART: Mart(
        ("sales", "store", "date"),
        definitions.delivery_logistics,
        "total_delayed_orders",
    ),
    SALES_MART: Mart(
        ("sales", "product", "store", "date"),
        definitions.sales_performance,
        "total_revenue",
    ),
}


def get_mart_table(lake: Lake, name: str) -> VersionedTable:
    return VersionedTable(lake.root / "gold" / name)


def read_mart(lake: Lake, name: str) -> DataFrame:
    """Read a mart through the catalog table ``marts.<name>``, as consumers do."""
    return lake.spark.table(lake.table_name(MART_DATABASE, name))


def serve_mart(lake: Lake, name: str) -> DataFrame:
    """Point the mart's catalog table at its latest committed build, and read it."""
    mart_table = get_mart_table(lake, name)
    commit = mart_table.latest()
    if not commit.number:
        raise FileNotFoundError(f"{name} has not been built in {lake.root.path}")
    lake.register(
        MART_DATABASE,
        name,
        mart_table.folder / commit.parts[DEFAULT_PARTITION],
        commit.ddl,
    )
    return read_mart(lake, name)


def rebuild_mart(lake: Lake, name: str, only_if_stale: bool = False) -> DataFrame:
    """Fully rebuild a mart. Readers see the previous build until the new one is complete.

    With ``only_if_stale``, skip the rebuild if the input history tables haven't changed since the last build.
    """
    mart = MARTS[name]
    mart_table = get_mart_table(lake, name)
    histories = [History(lake, TABLES[table]) for table in mart.inputs]
    input_versions = [history.stored.latest().number for history in histories]
    base_commit = mart_table.latest()
    if not only_if_stale or base_commit.notes.get("built_from") != input_versions:
        mart_df = mart.build(*(history.open_versions() for history in histories))
        mart_table.replace(mart_df, base_commit, built_from=input_versions)
    return serve_mart(lake, name)


def build_marts(
    source: Extracts, lake: Lake, names: Collection[str] = MARTS
) -> list[DataFrame]:
    """Update the input history tables of the named marts, then rebuild those marts."""
    catch_up(
        source,
        lake,
        dict.fromkeys(table for name in names for table in MARTS[name].inputs),
    )
    return run_in_parallel(lake.spark, lambda name: rebuild_mart(lake, name), names)


def preview(lake: Lake, name: str, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a published mart as JSON, with its total row count."""
    mart = read_mart(lake, name)
    sample_df = mart.limit(num_rows).selectExpr(
        "collect_list(to_json(struct(*), map('ignoreNullFields', 'false'))) as shown"
    )
    return sample_df.selectExpr("posexplode(shown)").selectExpr(
        f"'{name}' as mart_name",
        "pos + 1 as row_position",
        f"{mart.count()}L as mart_rows",
        "col as row_json",
    )


def _build_temporary_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return build_marts(Extracts(spark, source_dir), Lake.temporary(spark), [name])[0]


def mart_customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer mart: spend, orders, average order value and a top-10% label for every known buyer."""
    return _build_temporary_mart(spark, source_dir, CUSTOMER_MART)


def mart_delivery_logistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the logistics mart: delivered orders, mean delivery time and delay rate by month and store."""
    return _build_temporary_mart(spark, source_dir, DELIVERY_MART)


def mart_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales mart: orders, quantity, revenue, cost and margin by month, store, product and currency."""
    return _build_temporary_mart(spark, source_dir, SALES_MART)


def mart_publish_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all marts and read five rows of each by table name to verify that consumers can query them."""
    lake = Lake.temporary(spark)
    build_marts(Extracts(spark, source_dir), lake)
    return union_by_name(
        run_in_parallel(spark, lambda name: preview(lake, name), MARTS)
    )
