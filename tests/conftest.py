from __future__ import annotations

from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests.messy import generate_messy_tables
from tests.support import DAYS, write_extracts
from tillhouse.cli import main
from tillhouse.session import build_session
from tillhouse.storage.lake import Lake

# Tests are short-lived, so favor fast JIT compilation over peak performance. GC pauses don't matter.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, tmp_path / "lake", prefix=f"test_{uuid4().hex[:8]}_")


@pytest.fixture
def run(lake, capsys):
    """Run a CLI command against the test lake, assert its exit status and return its stdout."""

    def run_command(*args, status: int = 0) -> str:
        assert (
            main([*map(str, args), "--lake", lake.root.path, "--prefix", lake.prefix])
            == status
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("messy"),
        erased=[*range(0, 99, 3), 3, None],
        **generate_messy_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory) -> str:
    """Write two loads that pass all validation rules: a single sale of 10, replaced by a sale of 20 in the second."""
    day = date(2024, 3, 1)
    keys = dict.fromkeys(
        ["customer_key", "store_key", "product_key", "date_key", "line_number"], 1
    )
    base_row = {
        **keys,
        "order_date": day,
        "delivery_date": day,
        "calendar_date": day,
        "net_price": 10,
    }
    rows = [
        {**base_row, "order_key": n, "quantity": n, "load_date": load_date}
        for n, load_date in enumerate(DAYS[:2], start=1)
    ]
    tables = dict.fromkeys(["sales", "customer", "store", "product", "date"], rows)
    return write_extracts(tmp_path_factory.mktemp("tidy"), **tables)
