"""Check that every job with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

import tillhouse
from tests.support import assert_matches_sql, data_dir
from tillhouse.plain_sql import render_plain_sql

MODULES = [
    module_info.name
    for module_info in pkgutil.walk_packages(tillhouse.__path__, "tillhouse.")
]
JOBS = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(import_module(module), inspect.isfunction)
    if function.__module__ == module
    and "source_dir" in inspect.signature(function).parameters
    and render_plain_sql(function)
}


@pytest.fixture(scope="module", params=["sf0.001", "messy_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates runtime at this scale."""
    source_dir = (
        data_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    pool = ThreadPoolExecutor(8)
    yield {
        job: pool.submit(assert_matches_sql, spark, JOBS[job], source_dir)
        for job in sorted(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_jobs_are_discovered():
    assert {"mart_sales_performance", "snapshot_sales", "source_quality_report"} <= set(
        JOBS
    )
