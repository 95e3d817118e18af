"""Tests for ingesting source tables into the date-partitioned bronze layer."""

from __future__ import annotations

from datetime import date, timedelta
from shutil import copytree
from uuid import uuid4

import pytest

from tests.support import (
    DAYS,
    assert_same_rows,
    make_source_df,
    collect_sorted,
    write_extracts,
)
from tillhouse.bronze.copies import Bronze
from tillhouse.bronze.staging import create_staging_view
from tillhouse.inputs import open_tables
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.files import Folder
from tillhouse.tables import SALES, MissingColumnsError

FIRST, SECOND = DAYS[:2]


@pytest.fixture
def source(spark, tmp_path) -> Extracts:
    stores = [
        {"store_key": key, "load_date": day}
        for key, day in [(1, FIRST), (None, SECOND), (None, SECOND)]
    ]
    return Extracts(
        spark,
        write_extracts(
            tmp_path / "source", store=stores, orders=[{"load_date": SECOND}]
        ),
    )


def outcomes_by_table(copy_results) -> dict[str, str]:
    return {result.table_name: result.outcome for result in copy_results}


@pytest.mark.parametrize(
    "policy, served", [("first", [(0,)]), ("latest", [(5, "new")])]
)
def test_policy_selects_which_load_is_registered(spark, lake, policy, served):
    bronze = Bronze(lake)
    for day, df in zip(
        DAYS,
        [spark.range(1), spark.range(5, 6).selectExpr("id", "'new' as `odd name`")],
    ):
        bronze.write("Import Log", day, df)
        table_name = bronze.register("Import Log", day, policy)
    assert collect_sorted(spark.table(table_name)) == served
    assert bronze.read("Import Log", FIRST).count() == 1


def test_overwrite_interrupted_between_renames_loses_no_data(spark, lake, monkeypatch):
    def fail_on_final_rename(folder: Folder, target: Folder) -> None:
        if target.path.endswith("/dbo.items.parquet"):
            raise InterruptedError
        original_move_to(folder, target)

    bronze = Bronze(lake)
    original_move_to = Folder.move_to
    bronze.write("items", FIRST, spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", fail_on_final_rename)
        bronze.write("items", FIRST, spark.range(2))
    assert not bronze.folder("items", FIRST).exists()
    assert (
        bronze.load_dates("items") == [FIRST]
        and bronze.read("items", FIRST).count() == 2
    )


def test_year_of_loads_is_read_in_single_scan_despite_added_column(spark, lake):
    bronze = Bronze(lake)
    days = [FIRST + timedelta(offset) for offset in range(365)]
    bronze.write("store", days[0], spark.range(1).toDF("store_key"))
    for day in days[1:-1]:
        copytree(bronze.folder("store", days[0]).path, bronze.folder("store", day).path)
    bronze.write(
        "store",
        days[-1],
        spark.range(1).selectExpr("id as store_key", "'new' as manager"),
    )

    raw_df = open_tables(spark, lake.root.path).raw("store")
    assert raw_df._jdf.queryExecution().sparkPlan().collectLeaves().size() == 1
    assert dict(raw_df.select("load_date", "manager").collect()) == dict.fromkeys(
        days
    ) | {days[-1]: "new"}


def test_reads_loads_across_column_type_change(spark, lake):
    for day, dtype in zip(DAYS, ["int", "int", "bigint"]):
        Bronze(lake).write(
            "items", day, spark.range(1).selectExpr(f"cast(7 as {dtype}) as id")
        )
    assert collect_sorted(Bronze(lake).extracts("items", DAYS[:3])) == [
        (7, day) for day in DAYS[:3]
    ]


def test_ingest_casts_specified_columns(spark, lake, run, tmp_path):
    stores = [
        {"store_key": key, "square_meters": 5, "description": "long"}
        for key in (1, 300)
    ]
    folder = write_extracts(
        tmp_path / "source", store=stores, orders=[{"order_key": 300}]
    )
    target_types = "store_key tinyint, description varchar(2)"
    log = run(
        "ingest",
        "--source",
        folder,
        "--run-date",
        DAYS[-1],
        "--types",
        "store",
        target_types,
    )
    assert "{'store_key': (0, 1), 'description': (2, 0)}" in log
    store_df = spark.table(lake.table_name("dbo", "store")).select(
        "store_key", "square_meters", "description"
    )
    assert [dtype for _, dtype in store_df.dtypes] == ["tinyint", "int", "string"]
    assert collect_sorted(store_df) == [(None, 5, "lo"), (1, 5, "lo")]
    assert spark.table(lake.table_name("dbo", "orders")).first().order_key == 300


def test_rejects_path_traversal_in_table_name(spark, lake):
    with pytest.raises(ValueError, match="folder name"):
        Bronze(lake).write("../elsewhere", FIRST, spark.range(1))


@pytest.fixture
def url(spark) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the test's JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"


def test_staging_view_requires_all_declared_columns(spark):
    with pytest.raises(MissingColumnsError, match="net_price"):
        create_staging_view(make_source_df(spark, SALES, []).drop("net_price"), SALES)
