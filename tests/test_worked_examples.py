"""Test reports on small datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from itertools import count

from pytest import approx

from tests.support import DAYS, collect_sorted, write_extracts
from tillhouse.customers.identity import customer_person_segmentation
from tillhouse.delivery.curve import delivery_time_curve
from tillhouse.delivery.waiting import delivery_open_backlog
from tillhouse.history.churn import history_column_churn
from tillhouse.sales.anomalies import store_order_anomalies
from tillhouse.sales.arrivals import sales_arrival_lag
from tillhouse.sales.assortment import product_abc_classes, product_return_rates
from tillhouse.sales.growth import revenue_price_volume_mix, store_like_for_like_growth
from tillhouse.sales.margins import discount_impact
from tillhouse.sales.revenue import store_revenue_growth

MARCH = date(2024, 3, 1)
LAST_MARCH = date(2023, 3, 1)
ORDER_KEYS = count(1)


def make_sale(net_price=1, quantity=1, **overrides) -> dict:
    defaults = {
        "order_key": next(ORDER_KEYS),
        "line_number": 1,
        "order_date": MARCH,
        "store_key": 1,
        "product_key": 1,
    }
    return {
        **defaults,
        "currency_code": "EUR",
        "net_price": net_price,
        "quantity": quantity,
        **overrides,
    }


def order(
    order_date: date, delivery_days: int | None = None, store_key: int = 1
) -> dict:
    delivery_date = (
        None if delivery_days is None else order_date + timedelta(delivery_days)
    )
    return dict(
        order_key=next(ORDER_KEYS),
        store_key=store_key,
        order_date=order_date,
        delivery_date=delivery_date,
    )


def make_products(*categories: int) -> list[dict]:
    return [
        {"product_key": key, "category_key": category}
        for key, category in enumerate(categories, start=1)
    ]


def test_price_volume_mix_effects_sum_to_total_revenue_change(spark, tmp_path):
    """Category 1 grows from 20 units (mean price 15) to 30, 2 is discontinued and 3 is new. Product 9 is unknown."""
    prior_sales = [
        make_sale(10, 10, product_key=1),
        make_sale(20, 10, product_key=2),
        make_sale(50, 10, product_key=3),
    ]
    current_sales = [
        make_sale(11, 10, product_key=1),
        make_sale(20, 20, product_key=2),
        make_sale(7, 10, product_key=4),
        make_sale(5, product_key=9),
    ]
    sales = [
        *current_sales,
        *({**row, "order_date": LAST_MARCH} for row in prior_sales),
    ]
    result_df = revenue_price_volume_mix(
        spark, write_extracts(tmp_path, sales=sales, product=make_products(1, 1, 2, 3))
    )
    rows = collect_sorted(result_df.drop("currency_code"))
    assert rows == [
        (2024, None, 0, 5, 0, 0, 0, 5),
        (2024, 1, 300, 510, 150, 50, 10, 0),
        (2024, 2, 500, 0, 0, 0, 0, -500),
        (2024, 3, 0, 70, 0, 0, 0, 70),
    ]
    assert sum(sum(row[4:]) for row in rows) == 585 - 800


def test_like_for_like_growth_excludes_store_openings_and_closures(spark, tmp_path):
    stores = [
        {"store_key": 1, "open_date": LAST_MARCH},
        {"store_key": 2, "open_date": date(2023, 3, 2)},
        {"store_key": 3, "open_date": LAST_MARCH, "close_date": date(2024, 3, 31)},
    ]
    amounts = {LAST_MARCH: (100, 20, 80), MARCH: (110, 180, 10)}
    sales = [
        make_sale(amount, store_key=key, order_date=day)
        for day in amounts
        for key, amount in enumerate(amounts[day], 1)
    ]
    result_df = store_like_for_like_growth(
        spark, write_extracts(tmp_path, sales=sales, store=stores)
    )
    assert collect_sorted(result_df) == [
        (MARCH, "EUR", 300, 200, 1, 110, 100, 0.5, 0.1)
    ]


def test_abc_class_includes_product_that_reaches_its_threshold(spark, tmp_path):
    sales = [
        make_sale(amount, product_key=key)
        for key, amount in enumerate([50, 30, 10, 5, 5, -3], start=1)
    ]
    result_df = product_abc_classes(
        spark, write_extracts(tmp_path, sales=sales, product=make_products(*[1] * 6))
    )
    expected = [
        (1, 0.5, "A"),
        (2, 0.8, "A"),
        (3, 0.9, "B"),
        (4, 0.95, "B"),
        (5, 1, "C"),
    ]
    assert (
        collect_sorted(result_df.select("product_key", "cumulative_share", "abc_class"))
        == expected
    )


def test_return_rates_are_compared_with_category_baseline(spark, tmp_path):
    """10% of the category's 40 lines are returns, so the standard error is 0.3 / sqrt(product line count)."""
    sales = [make_sale(quantity=units) for units in (-2, -1, -1, 5, 0)]
    sales += [make_sale(quantity=units, product_key=2) for units in (-1, *[1] * 35)]
    result_df = product_return_rates(
        spark, write_extracts(tmp_path, sales=sales, product=make_products(7, 7))
    )
    assert collect_sorted(result_df) == [
        (1, 7, 5, 4, 4, 3, 0.75, 0.1, approx(0.65 / 0.15), True),
        (2, 7, 35, 1, 36, 1, 1 / 36, 0.1, approx((1 / 36 - 0.1) / 0.05), False),
    ]


def test_delivery_curve_right_censors_undelivered_orders(spark, tmp_path):
    orders = [
        order(MARCH, 1),
        order(MARCH, 3),
        order(DAYS[-1] - timedelta(3)),
        order(MARCH),
    ]
    result_df = delivery_time_curve(spark, write_extracts(tmp_path, orders=orders))
    assert collect_sorted(result_df) == [(1, 1, 4, 1, 0.25), (1, 3, 2, 1, 0.625)]


def test_arrival_lag_counts_loads_between_order_and_arrival(spark, tmp_path):
    late_sale = make_sale(order_date=date(2024, 9, 10), load_date=DAYS[2])
    sales = [
        make_sale(load_date=DAYS[0]),
        late_sale,
        {**late_sale, "load_date": DAYS[3]},
    ]
    sales += [
        make_sale(order_date=day, load_date=DAYS[1])
        for day in (DAYS[0], date(2024, 10, 1), date(2024, 10, 20))
    ]
    result_df = sales_arrival_lag(spark, write_extracts(tmp_path, sales=sales))
    assert collect_sorted(result_df) == [(1, 0, 3, 35, 0.75), (1, 2, 1, 83, 0.25)]


def test_column_churn_distinguishes_change_types(spark, tmp_path):
    states = [
        ("Lyon", None, 30),
        ("LYON ", None, 30),
        ("Nice", "Acme", 30),
        ("Nice", "Acme", 31),
        ("Nice", None, 31),
    ]
    loads = [
        {
            "customer_key": 1,
            "city": city,
            "company": company,
            "age": age,
            "load_date": day,
        }
        for day, (city, company, age) in zip(DAYS, states)
    ]
    result_df = history_column_churn(spark, write_extracts(tmp_path, customer=loads))
    assert collect_sorted(result_df) == [
        ("customer", "city", 2, 1, 0, 0, 1),
        ("customer", "company", 2, 1, 1, 1, 0),
    ]


def test_person_segmentation_combines_spend_across_matched_accounts(spark, tmp_path):
    # The personal details are fictional.
    person = {"given_name": "Ana", "surname": "Ruiz", "birthday": date(1980, 1, 1)}
    customers = [
        {"customer_key": 1, **person},
        {"customer_key": 2, **person, "surname": "RUIZ "},
        {"customer_key": 3},
    ]
    sales = [
        make_sale(amount, customer_key=key)
        for key, amount in [(1, 60), (2, 50), (3, 100)]
    ]
    result_df = customer_person_segmentation(
        spark, write_extracts(tmp_path, sales=sales, customer=customers)
    )
    assert collect_sorted(result_df) == [
        (1, 2, 110, "Top 10%", True),
        (3, 1, 100, "Standard", False),
    ]


def test_z_score_of_exactly_three_is_not_an_anomaly(spark, tmp_path):
    """Four orders every other day give a daily mean of 2 and a standard deviation of 2."""
    orders = [
        order(MARCH - timedelta(days_ago), store_key=key)
        for key in (8, 9)
        for days_ago in [*range(2, 29, 2)] * 4
    ]
    orders += [order(MARCH, store_key=key) for key in (8, 9) for _ in range(key)]
    rows = collect_sorted(
        store_order_anomalies(spark, write_extracts(tmp_path, orders=orders))
    )
    assert [row for row in rows if row[1] == MARCH] == [
        (8, MARCH, 8, 2, 3, False),
        (9, MARCH, 9, 2, 3.5, True),
    ]


def test_discounts_of_exactly_10_and_25_percent_fall_into_the_lower_band(
    spark, tmp_path
):
    sales = [
        make_sale(Decimal(price), unit_price=100)
        for price in ("101", "100", "90", "89.9999", "75", "74.9999")
    ]
    result_df = discount_impact(
        spark, write_extracts(tmp_path, sales=sales, product=make_products(1))
    )
    expected = {
        "markup": -1,
        "none": 0,
        "low": 10,
        "medium": Decimal("35.0001"),
        "high": Decimal("25.0001"),
    }
    assert (
        dict(result_df.select("discount_band", "discount_amount").collect()) == expected
    )


def test_order_is_overdue_from_eighth_day(spark, tmp_path):
    days = [
        {"date_key": offset, "calendar_date": MARCH + timedelta(offset)}
        for offset in (-1, 0, 7, 8, 9)
    ]
    source_dir = write_extracts(
        tmp_path,
        orders=[order(MARCH, 8), order(MARCH, 9)],
        store=[{"store_key": 1}],
        date=days,
    )
    rows = collect_sorted(delivery_open_backlog(spark, source_dir))
    assert [row[2:] for row in rows] == [(0, 0), (2, 0), (2, 0), (1, 1), (0, 0)]


def test_revenue_growth_is_null_when_comparison_month_is_missing(spark, tmp_path):
    amounts = {LAST_MARCH: 100, date(2024, 1, 1): 40, MARCH: 150, date(2024, 4, 1): 120}
    source_dir = write_extracts(
        tmp_path,
        sales=[make_sale(amount, order_date=day) for day, amount in amounts.items()],
    )
    rows = collect_sorted(store_revenue_growth(spark, source_dir))
    assert [row[4:] for row in rows] == [
        (None, None, 100),
        (None, None, 40),
        (None, 0.5, 190),
        (-0.2, None, 310),
    ]
