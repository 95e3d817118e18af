"""Customer data quality checks that run while an extract is still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sql import named_columns
from tillhouse.quality.rules import (
    ACCEPTED_VALUES,
    FINDING_COLUMNS,
    NOT_NULL,
    VIOLATION_PREDICATE,
    RULES,
    UNIQUE,
    count_findings,
)
from tillhouse.session import default_settings
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming.job import TableStream
from tillhouse.tables import CUSTOMER, LOAD_DATE

CUSTOMER_RULES = [rule for rule in RULES if rule.table == CUSTOMER.name]
FINDINGS_DDL = (
    "load_date date, rule int, bad_value string, tolerated int, row_count bigint"
)
REPORT_DDL = (
    "load_date date, checked_rows bigint, null_keys bigint, repeated_keys bigint, bad_genders bigint, "
    "bad_gender_rows bigint, passed boolean"
)
# The state grows with the number of keys, so it is kept on disk rather than on the executors' heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CustomerQualityMonitor(TableStream):
    """Validates rows in any arrival order. The state store counts every key; only violations and totals are emitted."""

    name = "customer_quality"
    inputs = (CUSTOMER,)
    output_ddl = REPORT_DDL
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.findings = VersionedTable(self.folder / "findings", FINDINGS_DDL)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        with default_settings(self.lake.spark, ROCKSDB_STATE_SETTINGS):
            return super().start(*streams, interval=interval)

    def transform(self, customers_df: DataFrame) -> DataFrame:
        return count_findings({CUSTOMER.name: customers_df}, CUSTOMER_RULES).filter(
            f"tolerated is null or {VIOLATION_PREDICATE}"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the findings and rebuild the report. Counts only increase, so taking the maximum is idempotent."""
        grouped_findings = batch_df.unionByName(self.findings.read()).groupBy(
            *FINDING_COLUMNS
        )
        self.findings.replace(
            grouped_findings.agg(*named_columns(row_count="max(row_count)"))
        )
        self.output.replace(_build_report(self.findings.read()))


def _build_report(findings_df: DataFrame) -> DataFrame:
    rule_filters = {
        rule.name: f"rule = {index}" for index, rule in enumerate(CUSTOMER_RULES)
    }
    return findings_df.groupBy(LOAD_DATE).agg(
        *named_columns(
            checked_rows=f"sum(if({rule_filters[NOT_NULL]}, row_count, 0))",
            null_keys=f"sum(if({rule_filters[NOT_NULL]} and {VIOLATION_PREDICATE}, row_count, 0))",
            repeated_keys=f"count_if({rule_filters[UNIQUE]} and {VIOLATION_PREDICATE})",
            bad_genders=f"count_if({rule_filters[ACCEPTED_VALUES]} and {VIOLATION_PREDICATE})",
            bad_gender_rows=f"sum(if({rule_filters[ACCEPTED_VALUES]} and {VIOLATION_PREDICATE}, row_count, 0))",
            passed=f"count_if({VIOLATION_PREDICATE}) = 0",
        )
    )
