"""Tests for mart business rules on handwritten order lines, and for publishing and refreshing marts."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    DAYS,
    query_duckdb,
    assert_same_rows,
    failing,
    make_source_df,
    collect_sorted,
    work_done,
    write_extracts,
)
from tillhouse.history.snapshots import catch_up
from tillhouse.history.store import History
from tillhouse.marts import definitions
from tillhouse.marts.definitions import (
    SALES_GRAIN,
    customer_segmentation,
    delivery_logistics,
    sales_performance,
)
from tillhouse.marts.incremental import (
    INPUT_TABLES,
    IncrementalSalesMart,
    mart_sales_incremental_refresh,
)
from tillhouse.marts.publish import (
    DELIVERY_MART,
    MARTS,
    build_marts,
    mart_publish_preview,
    read_mart,
    rebuild_mart,
)
from tillhouse.marts.star_export import RowCountError, export_wide_sales
from tillhouse.operators import grouping
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.scratch import materialize
from tillhouse.storage.versioned import VersionedTable
from tillhouse.tables import CUSTOMER, DATE, PRODUCT, SALES, STORE

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
CALENDAR = [
    {"date_key": day.month, "calendar_date": day, "month_number": day.month}
    for day in (MARCH, APRIL)
]


def line(order_key: int, line_number: int = 1, **overrides) -> dict:
    defaults = {
        "order_date": MARCH,
        "store_key": 1,
        "product_key": 1,
        "quantity": 1,
        "net_price": 10,
        "unit_cost": 6,
    }
    return {"order_key": order_key, "line_number": line_number, **defaults, **overrides}


def test_segmentation_ranks_unknown_customers_and_includes_top_decile_boundary(spark):
    spends = {None: 900, 1: 800, 2: 800, **{key: 100 - key for key in range(3, 11)}}
    sales = [
        line(order, customer_key=key, net_price=spend)
        for order, (key, spend) in enumerate(spends.items())
    ]
    customers = make_source_df(
        spark, CUSTOMER, [{"customer_key": key} for key in (1, 2, 3, 99)]
    )
    mart = customer_segmentation(make_source_df(spark, SALES, sales), customers)
    assert collect_sorted(mart.select("customer_key", "customer_segment")) == [
        (1, "Top 10%"),
        (2, "Top 10%"),
        (3, "Standard"),
    ]


def test_single_customer_with_null_spend_is_in_top_segment(spark):
    sales = make_source_df(spark, SALES, [line(1, customer_key=1, net_price=None)])
    mart = customer_segmentation(
        sales, make_source_df(spark, CUSTOMER, [{"customer_key": 1}])
    )
    assert collect_sorted(
        mart.select("total_spend", "average_order_value", "customer_segment")
    ) == [(None, None, "Top 10%")]


def test_delay_rate_divides_late_lines_by_order_count(spark):
    delivered = [
        line(1, n, delivery_date=MARCH + timedelta(days=days))
        for n, days in enumerate([7, 8, 8, -2])
    ]
    sales = make_source_df(spark, SALES, [*delivered, line(2)])
    mart = delivery_logistics(
        sales,
        make_source_df(spark, STORE, [{"store_key": 1}]),
        make_source_df(spark, DATE, CALENDAR),
    )
    assert [row[-4:] for row in collect_sorted(mart)] == [(1, Decimal("5.3"), 2, 200)]


def test_sales_mart_groups_products_by_label_and_double_counts_duplicate_dates(spark):
    sales = [
        line(1),
        line(1, 2, product_key=2, unit_cost=None),
        line(2, order_date=APRIL, net_price=0),
    ]
    mart = sales_performance(
        make_source_df(
            spark, SALES, [*sales, line(3, product_key=9), line(4, store_key=None)]
        ),
        make_source_df(
            spark,
            PRODUCT,
            [
                {"product_key": key, "product_name": "Lamp", "color": str(key)}
                for key in (1, 2)
            ],
        ),
        make_source_df(spark, STORE, [{"store_key": 1}]),
        make_source_df(spark, DATE, [*CALENDAR, {**CALENDAR[1], "date_key": 0}]),
    )
    assert [row[-6:] for row in collect_sorted(mart)] == [
        (1, 2, 20, 6, 4, 20),
        (1, 2, 0, 12, -12, None),
    ]


def make_sales_mart(spark, sales):
    """Build the sales mart with dimensions materialized to files, so Spark can estimate their size as small."""
    products = make_source_df(spark, PRODUCT, [{"product_key": 1}])
    stores = make_source_df(spark, STORE, [{"store_key": 1}])
    return sales_performance(
        sales,
        *map(materialize, (products, stores, make_source_df(spark, DATE, CALENDAR))),
    )


def test_large_unskewed_input_is_shuffled_once(spark):
    row_count = 200_000
    # Avoid a literal store key: unlike a stored column, Spark would constant-fold it out of the grouping.
    exprs = line(
        "id",
        order_date=f"'{MARCH}'",
        store_key="least(id + 1, 1)",
        currency_code="id % 100000",
    )
    columns = (
        f"cast({exprs.get(name, 'null')} as {dtype}) as {name}"
        for name, dtype in SALES.columns.items()
    )
    with work_done(spark) as metrics:
        mart = make_sales_mart(
            spark, spark.range(row_count, numPartitions=4).selectExpr(*columns)
        )
        totals = collect_sorted(mart.groupBy(mart.columns[-6:]).count())
    assert (
        totals == [(2, 2, 20, 12, 8, 40, row_count // 2)]
        and metrics["shuffled"] < 1.1 * row_count
    )


def test_single_shuffle_aggregation_matches_two_shuffle_aggregation(spark, monkeypatch):
    extreme_rows = [
        line(1, line_number, net_price=Decimal("9e14"), quantity=7)
        for line_number in (1, 2)
    ]
    rows_with_nulls = [
        line(2, unit_cost=None),
        line(3, quantity=None),
        line(4, order_date=APRIL, net_price=None),
    ]
    sales = make_source_df(spark, SALES, extreme_rows + rows_with_nulls)
    expected = make_sales_mart(spark, sales)
    monkeypatch.setattr(definitions, "MIN_GATHERED_BYTES", 0)
    monkeypatch.setattr(grouping, "MOST_FAIR_SHARES", 1000)
    actual = make_sales_mart(spark, sales)
    assert actual.dtypes == expected.dtypes and collect_sorted(
        actual
    ) == collect_sorted(expected)


def test_failed_rebuild_leaves_previous_mart_readable(
    spark, lake, messy_dir, monkeypatch
):
    before = collect_sorted(
        *build_marts(Extracts(spark, messy_dir), lake, [DELIVERY_MART])
    )
    failing_mart = MARTS[DELIVERY_MART]._replace(
        build=lambda *inputs: failing(delivery_logistics(*inputs))
    )
    monkeypatch.setitem(MARTS, DELIVERY_MART, failing_mart)
    with pytest.raises(PySparkException):
        rebuild_mart(lake, DELIVERY_MART)
    assert before and collect_sorted(read_mart(lake, DELIVERY_MART)) == before


def test_preview_returns_five_rows_from_each_mart(spark, messy_dir):
    preview = mart_publish_preview(spark, messy_dir).collect()
    for name in MARTS:
        mart, sample = query_duckdb(messy_dir, f"from {name}"), [
            row for row in preview if row.mart_name == name
        ]
        assert sorted((row.row_position, row.mart_rows) for row in sample) == [
            (n, len(mart)) for n in range(1, 6)
        ]
        values = {
            tuple(json.loads(row.row_json, parse_float=Decimal).values())
            for row in sample
        }
        assert len(values) == 5 and values <= set(mart)


def test_incremental_mart_matches_full_rebuild_after_each_refresh(
    spark, lake, messy_dir
):
    catch_up(Extracts(spark, messy_dir), lake, INPUT_TABLES)
    mart, last_changed = IncrementalSalesMart(lake), {}
    for day in [*DAYS, DAYS[-1]]:
        mart.refresh(day)
        rebuilt = query_duckdb(
            messy_dir, "from mart_sales_performance", loads=f"load_date <= '{day}'"
        )
        last_changed = {row: last_changed.get(row, day) for row in rebuilt}
        assert_same_rows(
            mart.read().collect(),
            [(*row, change_date) for row, change_date in last_changed.items()],
        )


def test_incremental_mart_preserves_unchanged_rows_and_partitions(
    spark, lake, tmp_path
):
    first, second, third = DAYS[:3]
    april_line = line(9, order_date=APRIL)
    loads = {
        first: [line(1), april_line],
        second: [line(1), line(1, 2, quantity=0), april_line],
        third: [april_line],
    }
    folder = write_extracts(
        tmp_path / "source",
        sales=[
            {**row, "load_date": day} for day, rows in loads.items() for row in rows
        ],
        product=[
            {"product_key": 1, "list_price": price, "load_date": day}
            for price, day in enumerate(loads)
        ],
        store=[{"store_key": 1, "load_date": first}],
        date=[{**row, "load_date": first} for row in CALENDAR],
    )
    catch_up(Extracts(spark, folder), lake, INPUT_TABLES)
    mart, results = IncrementalSalesMart(lake), []
    for day in loads:
        mart.refresh(day)
        results.append(
            (
                collect_sorted(mart.read().select("month_number", "last_changed")),
                mart.stored.latest().parts["0-4"],
            )
        )
    assert [rows for rows, _ in results] == [
        [(3, first), (4, first)],
        [(3, first), (4, first)],
        [(4, first)],
    ]
    assert len({april_folder for _, april_folder in results}) == 1


def test_brand_change_rewrites_only_months_with_sales_of_that_product(
    spark, lake, tmp_path
):
    first, second = DAYS[:2]
    brands = [
        (1, "Old", first),
        (2, "Other", first),
        (1, "New", second),
        (2, "Other", second),
    ]
    folder = write_extracts(
        tmp_path / "source",
        sales=[
            line(1, load_date=first),
            line(2, order_date=APRIL, product_key=2, load_date=first),
        ],
        product=[
            {"product_key": key, "brand": brand, "load_date": day}
            for key, brand, day in brands
        ],
        store=[{"store_key": 1, "load_date": first}],
        date=[{**row, "load_date": first} for row in CALENDAR],
    )
    catch_up(Extracts(spark, folder), lake, INPUT_TABLES)
    mart = IncrementalSalesMart(lake)
    mart.refresh(first)
    april_folder = mart.stored.latest().parts["0-4"]
    mart.refresh(second)
    actual = mart.read().select("month_number", "brand", "total_orders", "last_changed")
    assert collect_sorted(actual) == [(3, "New", 1, second), (4, "Other", 1, first)]
    assert mart.stored.latest().parts["0-4"] == april_folder


def test_incremental_mart_recovers_after_late_load_backfill(spark, lake, messy_dir):
    source = Extracts(spark, messy_dir)
    sales_history = History(lake, SALES)
    late_day = DAYS[3]
    catch_up(source, lake, ["product", "store", "date"])
    sales_history.catch_up(
        source.raw("sales"), set(source.load_dates("sales")) - {late_day}
    )
    mart = IncrementalSalesMart(lake)
    mart.refresh(late_day)
    before = {row[:-1] for row in mart.read().collect()}

    sales_history.backfill(source.raw("sales"), late_day)
    mart.refresh(DAYS[4])
    rebuilt = query_duckdb(messy_dir, "from mart_sales_performance")
    assert_same_rows(
        mart.read().collect(),
        [(*row, late_day if row in before else DAYS[4]) for row in rebuilt],
    )


def test_incremental_mart_has_grain_columns_before_first_load(spark, empty_dir):
    mart = mart_sales_incremental_refresh(spark, empty_dir)
    assert mart.isEmpty() and mart.columns[: len(SALES_GRAIN)] == list(SALES_GRAIN)


def test_export_with_join_fanout_is_not_published(spark, lake):
    target = VersionedTable(lake.root / "export")
    sales = make_source_df(spark, SALES, [line(1), line(2, order_date=APRIL)])
    product = make_source_df(spark, PRODUCT, [{"product_key": 1}])
    other_dims = [make_source_df(spark, table, []) for table in (STORE, CUSTOMER, DATE)]
    exported = export_wide_sales(target, sales, product, *other_dims)
    assert {file.split("/")[-2] for file in exported.inputFiles()} == {
        f"order_month={day}" for day in (MARCH, APRIL)
    }
    with pytest.raises(RowCountError):
        export_wide_sales(target, sales, product.union(product), *other_dims)
    assert target.read().count() == 2
