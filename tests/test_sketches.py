"""Check that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import query_duckdb, data_dir
from tillhouse.sketches.distinct import approx_distinct_buyers, approx_source_profile
from tillhouse.sketches.heavy_keys import KEY_COLUMNS, approx_heavy_keys
from tillhouse.sketches.quantiles import (
    ORDER_VALUE_QUANTILES,
    approx_customer_segmentation,
    approx_order_value_quantiles,
)
from tillhouse.tables import TABLES


@pytest.fixture(params=["sf0.1", "messy_dir", "empty_dir"])
def folder(request) -> str:
    return (
        data_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def assert_close_counts(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing a nonzero count in the last column to differ by 5% or by 2."""
    estimates = {row[:-1]: row[-1] for row in actual}
    assert len(actual) == len(expected)
    for *group_key, count in expected:
        assert estimates[tuple(group_key)] == pytest.approx(
            count, rel=0.05, abs=2 if count else 0
        )


def is_quantile(value, sorted_values: list, quantile: float, tolerance: float) -> bool:
    left = bisect_left(sorted_values, value)
    right = bisect_right(sorted_values, value)
    return (
        left < right
        and left / len(sorted_values) <= quantile + tolerance
        and right / len(sorted_values) >= quantile - tolerance
    )


def test_distinct_buyers(spark, folder):
    exact_sql = """
        select ['store_month', 'store', 'month', 'total'][grouping(store_key, order_month) + 1], store_key,
            order_month, count(*), count(distinct customer_key)
        from (select *, date_trunc('month', order_date)::date as order_month from current_sales)
        where customer_key is not null and store_key is not null and order_date is not null
        group by cube (store_key, order_month) having count(*) > 0
    """
    assert_close_counts(
        approx_distinct_buyers(spark, folder).collect(), query_duckdb(folder, exact_sql)
    )


def test_source_profile(spark, folder):
    exact_sql = " union all ".join(
        f"select '{table.name}', load_date, '{column}', count(*), count(*) - count({column}), "
        f"count(*) filter (trim({column}::varchar, ' ') = ''), count(distinct {column}) "
        f"from raw_{table.name} group by load_date"
        for table in TABLES.values()
        for column in table.columns
    )
    assert_close_counts(
        approx_source_profile(spark, folder).collect(), query_duckdb(folder, exact_sql)
    )


def test_heavy_hitters(spark, folder):
    estimates = {row[:3]: row[3:] for row in approx_heavy_keys(spark, folder).collect()}
    for column in KEY_COLUMNS:
        exact_sql = f"""
            select load_date, {column}, count(*), sum(count(*)) over (partition by load_date)
            from raw_sales group by load_date, {column}
        """
        for load_date, value, key_count, total_count in query_duckdb(folder, exact_sql):
            estimate = estimates.pop((load_date, column, value), None)
            if estimate:
                assert value is not None and key_count >= 0.005 * total_count
                assert estimate == (
                    pytest.approx(key_count, abs=0.005 * total_count),
                    total_count,
                )
            else:
                assert value is None or key_count < 0.01 * total_count
    assert not estimates


def test_customer_segmentation(spark, folder):
    exact_sql = """
        select customer_key, sum(net_price * quantity) as spend from current_sales
        where customer_key is not null group by customer_key having spend is not null
    """
    spend_by_customer = dict(query_duckdb(folder, exact_sql))
    actual = approx_customer_segmentation(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(spend_by_customer.items())
    assert all(
        (row.customer_segment == "Top 10%") == (row.total_spend >= row.spend_threshold)
        for row in actual
    )
    thresholds = {row.spend_threshold for row in actual}
    assert len(thresholds) <= 1 and all(
        is_quantile(value, sorted(spend_by_customer.values()), 0.9, 0.001)
        for value in thresholds
    )


def test_order_value_quantiles(spark, folder):
    exact_sql = """
        select row(store_key, order_year, currency_code), list(value order by value) from (
            select store_key, year(order_date) as order_year, currency_code, order_key,
                sum(net_price * quantity) as value
            from current_sales where order_date is not null group by all having value is not null
        ) group by all
    """
    values_by_group = dict(query_duckdb(folder, exact_sql))
    actual = approx_order_value_quantiles(spark, folder).collect()
    assert len(actual) == len(values_by_group)
    for row in actual:
        values = values_by_group[row[:3]]
        assert row.order_count == len(values)
        assert all(
            is_quantile(row[name], values, quantile, 0.005)
            for name, quantile in ORDER_VALUE_QUANTILES.items()
        )
