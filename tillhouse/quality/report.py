"""Run column-level data quality rules on raw loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.inputs import read_all_raw_loads
from tillhouse.operators.screening import semi_join_keys
from tillhouse.quality.rules import (
    FINDING_COLUMNS,
    VIOLATION_PREDICATE,
    RULES,
    Rule,
    with_rule_metadata,
    findings,
    count_findings,
    summarize_findings,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.protocol import LoadReader
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.storage.versioned import VersionedTable
from tillhouse.tables import LOAD_DATE, TABLES


def get_loads_for_day(
    spark: SparkSession, source: LoadReader, load_date: date
) -> dict[str, DataFrame]:
    """Return the loads available for ``load_date`` by table name, in the format ``run_quality_checks`` expects."""
    loads = zip(
        TABLES,
        run_in_parallel(spark, lambda table: source.load(table, load_date), TABLES),
    )
    return {
        name: TABLES[name].renamed(df).withColumn(LOAD_DATE, lit(load_date))
        for name, df in loads
        if df is not None
    }


def run_quality_checks(
    extracts: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Evaluate the rules on the given tables, and return one pass/fail result per rule and load."""
    results = summarize_findings(count_findings(extracts, rules))
    return with_rule_metadata(
        results, rules, "checked_rows", "failures", "failures = 0 as passed"
    )


def store_failures(
    extracts: Mapping[str, DataFrame],
    target: VersionedTable,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Write every failing raw row to ``target`` as JSON with the rule it violates, and return the invalid values."""
    violations = materialize(
        count_findings(extracts, rules).filter(VIOLATION_PREDICATE)
    )

    def get_failing_rows(table: str) -> DataFrame:
        candidates_df = extracts[table].filter(
            " or ".join(rule.is_suspect() for rule in rules if rule.table == table)
        )
        failing_df = semi_join_keys(
            findings(candidates_df, table, rules, "struct(*) as raw_row"),
            violations.select(*FINDING_COLUMNS),
        )
        return with_rule_metadata(
            failing_df,
            rules,
            "bad_value",
            "to_json(raw_row, map('ignoreNullFields', 'false')) as row_json",
        )

    target.replace(
        union_by_name(
            map(
                get_failing_rows, sorted({rule.table for rule in rules} & set(extracts))
            )
        )
    )
    return with_rule_metadata(violations, rules, "bad_value", "row_count")


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the declared rules on the raw rows of every load, and count the failures per rule.

    Passing rules are listed too. ``failures`` counts rows for ``not_null``, and distinct invalid values for the
    other rules.
    """
    return run_quality_checks(read_all_raw_loads(spark, source_dir))


def quality_failure_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invalid values and their row counts for every failed rule, so they can be fixed at the source."""
    return store_failures(
        read_all_raw_loads(spark, source_dir),
        VersionedTable(create_scratch_folder(spark, "failing-rows")),
    )
