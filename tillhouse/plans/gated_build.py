"""The daily pipeline with a data quality gate: everything downstream of a load that fails a rule is skipped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.bronze.copies import Bronze
from tillhouse.history.snapshots import snapshot_tables
from tillhouse.history.store import History, MergeOptions
from tillhouse.marts.publish import MARTS, rebuild_mart, get_mart_table
from tillhouse.quality.report import run_quality_checks, get_loads_for_day
from tillhouse.quality.rules import RULES, Rule
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.protocol import LoadReader
from tillhouse.storage.frames import union_with_table_name, create_small_df
from tillhouse.storage.lake import Lake
from tillhouse.tables import TABLES


class NodeResult(NamedTuple):
    """The outcome of a snapshot or mart ('built' or 'skipped') and its row count after the run."""

    run_date: date
    node_name: str
    outcome: str
    row_count: int


class BuildResult(NamedTuple):
    nodes: list[NodeResult]
    failed_rules: list[Row]


def build_day(
    source: LoadReader,
    lake: Lake,
    run_date: date,
    rules: Sequence[Rule] = RULES,
    options: MergeOptions = MergeOptions(),
) -> BuildResult:
    """Validate one day's loads, merge those that pass, and rebuild the marts whose inputs were all merged.

    A bronze copy that fails is marked as refused, so that exports and reports on the lake skip it too.
    """
    spark = lake.spark
    loads = get_loads_for_day(spark, source, run_date)
    has_rules = any(rule.table in loads for rule in rules)
    failed_rules = (
        run_quality_checks(loads, rules).filter("not passed").collect()
        if has_rules
        else []
    )
    passed_tables = set(loads) - {rule.table_name for rule in failed_rules}
    if isinstance(source, Bronze):
        for rule in failed_rules:
            source.refuse(
                rule.table_name,
                run_date,
                f"{rule.column_name} fails the rule {rule.rule_name}",
            )
    snapshot_tables(source, lake, run_date, passed_tables, options)
    buildable_marts = [
        name for name, mart in MARTS.items() if passed_tables.issuperset(mart.inputs)
    ]
    run_in_parallel(
        spark,
        lambda name: rebuild_mart(lake, name, only_if_stale=True),
        buildable_marts,
    )

    built_nodes = {*map(_snapshot_node_name, passed_tables), *buildable_marts}
    row_counts = _count_stored_rows(lake)
    nodes = [
        NodeResult(
            run_date,
            node,
            "built" if node in built_nodes else "skipped",
            row_counts.get(node, 0),
        )
        for node in (*map(_snapshot_node_name, TABLES), *MARTS)
    ]
    return BuildResult(nodes, failed_rules)


def _snapshot_node_name(table: str) -> str:
    return f"snapshot_{table}"


def _count_stored_rows(lake: Lake) -> dict[str, int]:
    """Count the rows of every non-empty snapshot and mart, in one job that reads only file footers."""
    histories = {
        _snapshot_node_name(name): History(lake, table)
        for name, table in TABLES.items()
    }
    marts = {name: get_mart_table(lake, name) for name in MARTS}
    node_dfs = {
        node: history.versions()
        for node, history in histories.items()
        if history.load_dates()
    }
    node_dfs |= {
        node: mart.read() for node, mart in marts.items() if mart.latest().number
    }
    if not node_dfs:
        return {}
    combined_df = union_with_table_name(
        {node: df.select() for node, df in node_dfs.items()}
    )
    return dict(combined_df.groupBy("table_name").count().collect())


def lakehouse_gated_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the gated build for each load date in order, and report which snapshots and marts were built or skipped."""
    source = Extracts(spark, source_dir)
    lake = Lake.temporary(spark)
    nodes = [
        node
        for load_date in source.all_load_dates(TABLES)
        for node in build_day(source, lake, load_date).nodes
    ]
    return create_small_df(
        spark,
        nodes,
        "run_date date, node_name string, outcome string, row_count bigint",
    )
