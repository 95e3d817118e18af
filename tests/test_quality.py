"""Test column rules and key validation not covered by the reference SQL comparisons."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    DAYS,
    query_duckdb,
    assert_same_rows,
    make_source_df,
    collect_sorted,
)
from tillhouse.quality.key_guard import validate_keys
from tillhouse.quality.report import run_quality_checks, store_failures
from tillhouse.quality.rules import ACCEPTED_VALUES, NOT_NULL, RULES, UNIQUE, Rule
from tillhouse.quality.volumes import check_load_volumes
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.versioned import VersionedTable
from tillhouse.tables import SALES, STORE

STATUS_RULES = [
    Rule("store", "store_status", NOT_NULL),
    Rule("store", "store_status", UNIQUE),
    Rule("store", "store_status", ACCEPTED_VALUES, ("Closed", "Owner's leave")),
]


@pytest.fixture
def stores(spark):
    statuses = [
        None,
        None,
        None,
        "Closed",
        "closed",
        "closed",
        "Closed ",
        "Owner's leave",
    ]
    return {
        "store": make_source_df(
            spark,
            STORE,
            [{"store_status": status, "load_date": DAYS[0]} for status in statuses],
            True,
        )
    }


def test_eighteen_rules_are_declared():
    assert len(set(RULES)) == 18


def test_quality_checks_accept_custom_rules(stores):
    result_df = run_quality_checks(stores, STATUS_RULES).select(
        "rule_name", "checked_rows", "failures"
    )
    assert collect_sorted(result_df) == [
        (ACCEPTED_VALUES, 8, 2),
        (NOT_NULL, 8, 3),
        (UNIQUE, 8, 1),
    ]


def test_unknown_rule_raises(stores):
    with pytest.raises(ValueError, match="unknown rule"):
        run_quality_checks(stores, [Rule("store", "store_key", "positive")])


def test_failing_rows_are_stored_with_their_rule(lake, stores):
    target = VersionedTable(lake.root / "failing")
    store_failures(stores, target, STATUS_RULES)
    failures = [
        (row.rule_name, json.loads(row.row_json)["store_status"])
        for row in target.read().collect()
    ]
    assert_same_rows(
        failures,
        [(NOT_NULL, None)] * 3
        + [(UNIQUE, "closed"), (ACCEPTED_VALUES, "closed")] * 2
        + [(ACCEPTED_VALUES, "Closed ")],
    )


def test_validate_keys_quarantines_all_rejected_rows(spark, lake, messy_dir):
    quarantine = VersionedTable(lake.root / "quarantine")
    validate_keys(Extracts(spark, messy_dir).raw("sales"), SALES, quarantine)
    rejected_sql = "from raw_sales anti join accepted_sales using (order_key, line_number, load_date)"
    assert_same_rows(quarantine.read().collect(), query_duckdb(messy_dir, rejected_sql))


def test_load_volumes_are_flagged_only_beyond_thresholds(spark):
    rows = [
        {"load_date": day}
        for day, row_count in zip(DAYS, [80, 100, 95, 90, 113])
        for _ in range(row_count)
    ]
    volumes_df = check_load_volumes(
        {"store": make_source_df(spark, STORE, rows, dated=True)}
    ).orderBy("load_date")
    assert [load.verdict for load in volumes_df.collect()] == [
        "first",
        "usual",
        "usual",
        "shrunk",
        "swollen",
    ]
