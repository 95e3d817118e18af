"""Tests for the models against locally computed baselines on held-out data, and on input with no signal."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from heapq import nlargest
from itertools import combinations, islice
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support import query_duckdb, assert_same_rows, data_dir, make_source_df
from tillhouse.models import recommendations
from tillhouse.models.behaviour import customer_behaviour_clusters
from tillhouse.models.demand import demand_forecast, forecast_units
from tillhouse.models.matching import (
    EXACT_PATTERNS,
    HOUSEHOLD_FIELDS,
    PERSONAL_FIELDS,
    customer_fuzzy_matching,
    match_accounts,
    count_matching_pairs,
)
from tillhouse.models.recommendations import product_recommendations, recommend
from tillhouse.models.repurchase import (
    build_buyer_periods,
    customer_repurchase_propensity,
)
from tillhouse.session import run_in_parallel
from tillhouse.storage.frames import create_small_df
from tillhouse.tables import CUSTOMER, ORDERS, PRODUCT, SALES

CUTOFF = "(select max(load_date) - 180 from raw_{})"


@pytest.fixture(params=[True, False], ids=["sf0.1", "messy"])
def learnable(request) -> bool:
    """Return whether accuracy can be tested. The messy extracts are random, so only their output rows are checked."""
    return request.param


@pytest.fixture
def folder(learnable, messy_dir) -> str:
    return data_dir("sf0.1") if learnable else messy_dir


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_repurchase_propensity_auc_matches_or_beats_recency_baseline(
    spark, folder, learnable
):
    cutoff = CUTOFF.format("orders")
    query = f"""
        select customer_key, bool_or(order_date - {cutoff} between 0 and 179),
            max(order_date - {cutoff}) filter (order_date < {cutoff}) as latest
        from current_orders where customer_key is not null group by customer_key having latest is not null
    """
    baseline = query_duckdb(folder, query)
    predictions = customer_repurchase_propensity(spark, folder).collect()
    assert_same_rows((row[:2] for row in predictions), (row[:2] for row in baseline))
    model_auc, baseline_auc = (
        roc_auc(pdf[2], pdf[1]) for pdf in map(pd.DataFrame, (predictions, baseline))
    )
    assert all(0 <= row.repurchase_probability <= 1 for row in predictions)
    assert model_auc >= baseline_auc or not learnable


def test_demand_forecast_beats_last_month_and_yearly_mean_baselines(
    spark, folder, learnable
):
    query = """
        with dated as (
            select *, (select date_trunc('month', max(load_date)) - interval 3 month from raw_sales) as start
            from current_sales
        ),
        lines as (
            select *, date_diff('month', start, order_date) as month
            from dated join current_product using (product_key)
            where store_key is not null and category_key is not null and quantity > 0
        )
        select row(store_key, category_key, (start + to_months(ahead::int))::date), sum(if(month = ahead, quantity, 0)),
            sum(if(month = -1, quantity, 0)), sum(if(month between -12 and -1, quantity, 0)) / 12
        from (select *, unnest([0, 1, 2]) as ahead from lines) group by all having min(month) < 0
    """
    expected = query_duckdb(folder, query)
    forecasts = demand_forecast(spark, folder).collect()
    assert_same_rows(
        (row[:4] for row in forecasts), ((*key, actual) for key, actual, *_ in expected)
    )
    assert all(0 <= row.forecast_units < math.inf for row in forecasts)
    if learnable:
        error = sum(abs(row.forecast_units - row.actual_units) for row in forecasts)
        assert error < sum(
            abs(last_month - actual) for _, actual, last_month, _ in expected
        )
        assert error < sum(
            abs(yearly_mean - actual) for _, actual, _, yearly_mean in expected
        )


def test_forecast_learns_seasonality_from_all_years_and_ignores_outlier_dates(spark):
    def make_order_dates(years: range, december_sales: int) -> list[date]:
        months = [date(year, month, 1) for year in years for month in range(1, 13)]
        return [
            month
            for month in months
            for _ in range(december_sales if month.month == 12 else 40)
        ]

    def forecast_december(days: list[date]) -> float:
        sales = make_source_df(
            spark,
            SALES,
            [
                dict(store_key=1, product_key=1, quantity=1, order_date=day)
                for day in days
            ],
        )
        products = make_source_df(
            spark, PRODUCT, [{"product_key": 1, "category_key": 1}]
        )
        return max(
            forecast_units(sales, products, date(2025, 1, 1)).rows.collect()
        ).forecast_units

    recent = make_order_dates(range(2021, 2025), december_sales=40)
    variants = [
        recent,
        recent + [date(2012, 12, 1)] * 2,
        recent + make_order_dates(range(2012, 2021), december_sales=120),
    ]
    baseline, with_outliers, with_old_peaks = run_in_parallel(
        spark, forecast_december, variants
    )
    assert with_outliers == pytest.approx(baseline) and with_old_peaks > 1.5 * baseline


def test_repurchase_training_periods_cover_full_order_history(spark):
    cutoff = date(2024, 7, 1)
    orders = [
        {"customer_key": 1, "order_date": cutoff - timedelta(age_days)}
        for age_days in (901, 900, 1, -5)
    ]
    periods = build_buyer_periods(make_source_df(spark, ORDERS, orders), cutoff).select(
        "period", "orders", "repurchased"
    )
    expected = [
        (0, 3, True),
        (1, 2, True),
        (2, 2, False),
        (3, 2, False),
        (4, 2, False),
        (5, 1, True),
    ]
    assert_same_rows(periods.collect(), expected)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, folder, learnable
):
    query = f"""
        select distinct order_date < {CUTOFF.format("sales")}, customer_key, product_key
        from current_sales join current_product using (product_key)
        where customer_key is not null and order_date is not null and quantity > 0
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for is_train, customer, product in query_duckdb(folder, query):
        (train if is_train else holdout)[customer].add(product)
    for customer, *rec in sorted(product_recommendations(spark, folder).collect()):
        recs_by_customer[customer].append(rec)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recs_by_customer.keys() == {
        customer
        for customer, bought in train.items()
        if len(bought) < len(buyer_counts)
    }
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        ranks, products, scores = zip(*recs)
        baseline = list(
            islice(
                (product for product in popular if product not in train[customer]), 10
            )
        )
        assert ranks == tuple(range(1, len(baseline) + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(
            {product for product in products if product in buyer_counts}
            - train[customer]
        ) == len(baseline)
        hits += bool(holdout[customer].intersection(products))
        baseline_hits += bool(holdout[customer].intersection(baseline))
    assert hits > baseline_hits or not learnable


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    rng, smoothing, top_k = Random(7), 2, 3
    monkeypatch.setattr(recommendations, "BLENDS", (smoothing,))
    subcats = {product: rng.choice([1, 2, 3, None]) for product in range(30)}
    purchases = {
        customer: set(rng.sample(range(30), rng.choice([1, 2, 5, 28])))
        for customer in range(40)
    }
    defaults = {"order_date": date(2024, 1, 1), "quantity": 1}
    sales = [
        {**defaults, "customer_key": customer, "product_key": key}
        for customer in purchases
        for key in purchases[customer]
    ]
    products = [
        {"product_key": key, "sub_category_key": subcats[key]} for key in subcats
    ]
    scored = recommend(
        make_source_df(spark, SALES, sales),
        make_source_df(spark, PRODUCT, products),
        date(2024, 2, 1),
        top_k,
    )

    buyer_counts = Counter(sale["product_key"] for sale in sales)
    subcat_totals = Counter(subcats[sale["product_key"]] for sale in sales)

    def score(bought: set[int], product: int) -> float:
        count = sum(subcats[other] == subcats[product] for other in bought)
        total = subcat_totals[subcats[product]]
        return (
            (count + smoothing * total / len(sales))
            / (len(bought) + smoothing)
            * buyer_counts[product]
            / total
        )

    expected = [
        (customer, rank, top_score)
        for customer, bought in purchases.items()
        for rank, top_score in enumerate(
            nlargest(
                top_k, (score(bought, key) for key in buyer_counts.keys() - bought)
            ),
            start=1,
        )
    ]
    assert_same_rows(scored.rows.drop("product_key").collect(), expected)


def test_behaviour_clusters_have_lower_inertia_than_spend_quintiles(spark, folder):
    buyers = (
        customer_behaviour_clusters(spark, folder)
        .orderBy("spend", "customer_key")
        .toPandas()
    )
    log_features = np.log1p(
        buyers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(buyers.cluster_id).mean().to_numpy()
    nearest = (
        ((scaled_features.to_numpy()[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert len(centroids) == 5 and (nearest == buyers.cluster_id).mean() > 0.95
    assert compute_inertia(buyers.cluster_id) < compute_inertia(
        5 * np.arange(len(buyers)) // len(buyers)
    )


def test_matching_finds_injected_duplicates_without_merging_household_members(spark):
    # All records are synthetic, generated from random letters.
    rng = Random(11)

    def make_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuv", k=7)) + "e"

    def make_birthday() -> date:
        return date(1950, 1, 1) + timedelta(days=rng.randrange(18_000))

    given_names = [make_word() for _ in range(300)]
    surnames = [make_word() for _ in range(900)]
    people = [
        {
            "given_name": rng.choice(given_names),
            "surname": rng.choice(surnames),
            "birthday": make_birthday(),
            "street_address": make_word(),
            "zip_code": str(rng.randrange(500)),
        }
        for _ in range(3000)
    ]
    people += [
        {**person, "given_name": rng.choice(given_names), "birthday": make_birthday()}
        for person in people[:500]
    ]
    mutations = [
        lambda person: {"surname": person["surname"].replace("e", "é").upper()},
        lambda person: {"street_address": make_word(), "zip_code": "moved"},
        lambda person: {"surname": make_word()},
        lambda person: {
            "given_name": person["given_name"][1:],
            "street_address": make_word(),
            "zip_code": None,
        },
        lambda person: {"birthday": date(1900, 1, 1)},
    ]
    owners = [*range(len(people)), *rng.sample(range(len(people)), 400)]
    accounts = people + [
        people[owner] | rng.choice(mutations)(people[owner])
        for owner in owners[len(people) :]
    ]

    matched = match_accounts(
        make_source_df(
            spark,
            CUSTOMER,
            ({**row, "customer_key": n} for n, row in enumerate(accounts)),
        )
    )
    merged = matched.where("person_key < customer_key").collect()
    true_positives = sum(owners[row.customer_key] == row.person_key for row in merged)
    assert true_positives >= 0.97 * len(merged) and true_positives >= 0.97 * 400
    assert all(
        row.match_rule and math.isfinite(row.match_probability) for row in merged
    )


def test_matching_distinguishes_people_with_common_names_or_same_name_and_address(
    spark,
):
    # All records are synthetic. A few names are very common, and some children share a parent's full name.
    rng = Random(12)
    names = ["".join(rng.choices("abcdefghiklmnoprstuv", k=8)) for _ in range(200)]
    name_weights = [1 / rank for rank in range(1, 201)]

    def make_person(house_number: int) -> dict:
        given_name, surname = rng.choices(names, name_weights, k=2)
        birthday = date(1940, 1, 1) + timedelta(rng.randrange(18_000))
        address = {
            "street_address": f"{house_number} high street",
            "zip_code": str(rng.randrange(300)),
        }
        return {
            "given_name": given_name,
            "surname": surname,
            "birthday": birthday,
            **address,
        }

    people = [make_person(house_number) for house_number in range(3000)]
    people += [
        parent | {"birthday": parent["birthday"] + timedelta(10_000)}
        for parent in people[:100]
    ]
    owners = [*range(len(people)), *rng.sample(range(len(people)), 300)]
    mutations = [{}, {"surname": "newlywed"}, {"street_address": None}]
    accounts = people + [
        people[owner] | rng.choice(mutations) for owner in owners[len(people) :]
    ]

    matched = match_accounts(
        make_source_df(
            spark,
            CUSTOMER,
            ({**row, "customer_key": n} for n, row in enumerate(accounts)),
        )
    )
    merged = matched.where("person_key < customer_key").collect()
    true_positives = sum(owners[row.customer_key] == row.person_key for row in merged)
    assert true_positives >= 0.97 * len(merged) and true_positives >= 0.97 * 300


def test_matching_agrees_with_manually_verified_identities(spark):
    folder = data_dir("sf0.1")
    checks = (
        pd.read_parquet(f"{folder}/identity_checks.parquet")
        .dropna()
        .drop_duplicates("customer_key")
    )
    joined = (
        customer_fuzzy_matching(spark, folder)
        .toPandas()
        .merge(checks, on="customer_key", suffixes=("", "_seen"))
    )

    def count_pairs(*group_cols: str) -> int:
        return sum(
            math.comb(size, 2) for size in joined.groupby(list(group_cols)).size()
        )

    true_positives = count_pairs("person_key", "person_key_seen")
    assert true_positives >= 0.95 * count_pairs(
        "person_key"
    ) and true_positives >= 0.9 * count_pairs("person_key_seen")


def test_pair_counts_from_group_sizes_match_pairwise_comparison(spark):
    rng = Random(2)
    fields = PERSONAL_FIELDS + HOUSEHOLD_FIELDS
    accounts = [
        {field: rng.choice(["a", "a", "b", None]) for field in fields}
        for _ in range(40)
    ]
    ddl = ", ".join(["node int", *(f"{field} string" for field in fields)])
    accounts_df = create_small_df(
        spark, [(node, *account.values()) for node, account in enumerate(accounts)], ddl
    )
    agreements = [
        {field for field in fields if left[field] and left[field] == right[field]}
        for left, right in combinations(accounts, 2)
    ]
    expected = {
        pattern: sum(pattern.equal <= equal_fields for equal_fields in agreements)
        for pattern in EXACT_PATTERNS
    }
    assert count_matching_pairs(accounts_df, EXACT_PATTERNS) == expected


def test_matching_assigns_each_messy_account_to_exactly_one_person(spark, messy_dir):
    matched = customer_fuzzy_matching(spark, messy_dir).toPandas()
    keys_by_person = matched.groupby("person_key").customer_key
    assert sorted(matched.customer_key) == sorted(
        row[0] for row in query_duckdb(messy_dir, "from current_customer")
    )
    assert list(keys_by_person.transform("min")) == list(matched.person_key)
    assert list(keys_by_person.transform("size")) == list(matched.account_count)
