"""Test the generic operators against simple reference implementations."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest

from tests.support import assert_same_rows, largest_task_share, collect_sorted, settings
from tillhouse.functions.money import rounded_quotient
from tillhouse.functions.sql import text_literal
from tillhouse.functions.text import fold_to_alphanumeric, deletion_variants
from tillhouse.operators import joins
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tillhouse.operators.grouping import repartition_if_balanced
from tillhouse.operators.novelty import build_range_filter, find_new_rows
from tillhouse.operators.ordering import with_ranks, with_running_total
from tillhouse.operators.screening import (
    get_accepted_rows,
    get_rejected_rows,
    semi_join_keys,
)
from tillhouse.storage.frames import create_small_df

NAN = float("nan")


@pytest.fixture
def large_cluster(spark, monkeypatch):
    """Disable automatic broadcast joins and partition coalescing so that skew can be measured."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        yield


def test_screening_deduplicates_rows_and_rejects_invalid_keys(spark):
    valid_rows = [(1, "a", 1.0), (2, None, NAN), (3, None, None)]
    invalid_rows = [
        (4, "a", 1.0),
        (4, "a ", 1.0),
        (5, "a", None),
        (5, "a", 0.0),
        (5, "a", 0.0),
        (None, "a", 1.0),
    ]
    df = create_small_df(
        spark,
        valid_rows + valid_rows[1:] + invalid_rows,
        "id int, text string, number double",
    )
    assert_same_rows(get_accepted_rows(df, ["id"]).collect(), valid_rows)
    assert_same_rows(get_rejected_rows(df, ["id"]).collect(), invalid_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, large_cluster, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    fact_df = spark.range(2000).selectExpr(
        "id", "array(0, null, 1, id % 97)[int(id % 4)] as key"
    )
    dim_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (5, "d"), (None, "e")],
        "key bigint, label string",
    )
    result_df = joins.skew_aware_join(fact_df, dim_df, "key", ["id"], how)
    assert_same_rows(
        result_df.collect(),
        fact_df.join(dim_df, "key", how).select(*result_df.columns).collect(),
    )


@pytest.mark.parametrize("busy_key", ["0", "null"])
def test_skew_aware_join_distributes_hot_key(spark, large_cluster, busy_key):
    fact_df = spark.range(20_000).selectExpr(
        "id", f"if(id % 2 = 0, {busy_key}, id) as key"
    )
    dim_df = spark.range(20_000).selectExpr("id as key", "-id as label")
    assert largest_task_share(fact_df.join(dim_df, "key", "left")) > 0.5
    assert (
        largest_task_share(
            joins.skew_aware_join(fact_df, dim_df, "key", ["id"], "left")
        )
        < 0.15
    )


def test_semi_join_keys_avoids_skew_from_duplicate_rows(spark, large_cluster):
    df = spark.range(20_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, null, id) as key"
    )
    result_df = semi_join_keys(df, df.distinct())
    assert result_df.count() == 20_000 and largest_task_share(result_df) < 0.2


@pytest.mark.parametrize("within", [[], ["league"]])
def test_ranks_match_window_rank(spark, large_cluster, within):
    score_expr = "case when id % 2 = 0 then 7 when id % 11 = 0 then null else pmod(xxhash64(id), 900) - 450 end"
    df = spark.range(6000).selectExpr(
        "id", "id % 3 as league", f"cast({score_expr} as decimal(38,4)) as score"
    )
    partition_by = "partition by league" if within else ""
    expected_df = df.selectExpr(
        "id",
        f"rank() over ({partition_by} order by score desc)",
        f"count(*) over ({partition_by})",
    )
    result_df = with_ranks(df, {"place": "score"}, "id", within)
    assert_same_rows(
        result_df.select("id", "place", "ranked_rows").collect(), expected_df.collect()
    )
    assert largest_task_share(result_df) < 0.2


def test_ranks_distinguish_decimals_that_are_equal_as_doubles(spark):
    df = spark.range(50).selectExpr(
        "id", "cast(1e25BD + id * 0.0001 as decimal(38,4)) as score"
    )
    assert collect_sorted(
        with_ranks(df, {"place": "score"}, "id").select("id", "place")
    ) == [(n, 50 - n) for n in range(50)]


def test_running_totals_match_window_partitioned_by_key(spark, large_cluster):
    df = spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, 40, id % 83) as key",
        "pmod(xxhash64(id), 5) as day",
        "id % 7 - 2 as amount",
    )
    window = "over (partition by key order by day, id)"
    expected_df = df.selectExpr(
        "*", f"row_number() {window}", f"sum(amount) {window}", f"lag(day) {window}"
    )
    result_df = with_running_total(df, "key", ["day", "id"], "amount")
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert largest_task_share(result_df) < 0.2


def test_as_of_join_matches_latest_record_with_unbounded_lookback(spark):
    rng = Random(3)
    days = [date(1970, 1, 1) + timedelta(days=offset) for offset in range(-200, 900)]
    series = [(key, day) for key in "ab" for day in rng.sample(days[100:700], 15)]
    facts = [
        (n, rng.choice(["a", "b", "c", None]), rng.choice(days)) for n in range(400)
    ] + [(400, "a", None)]
    result_df = as_of_join(
        create_small_df(spark, facts, "id int, key string, day date"),
        create_small_df(spark, series, "key string, since date"),
        key=["key"],
        day="day",
        since="since",
        spread_by=["id"],
    )
    expected = [
        (
            n,
            key,
            day,
            max(
                (
                    since
                    for series_key, since in series
                    if series_key == key and day and since <= day
                ),
                default=None,
            ),
        )
        for n, key, day in facts
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_resolves_long_chains_in_any_order(spark):
    nodes = Random(5).sample(range(120), 120)
    chains = [nodes[:70], nodes[70:117], nodes[117:119], nodes[119:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    result_df = connected_components(
        spark.range(120).toDF("node"),
        create_small_df(spark, edges, "node bigint, parent bigint"),
    )
    assert_same_rows(
        result_df.collect(),
        [(node, min(chain), len(chain)) for chain in chains for node in chain],
    )


def test_shared_value_edges_link_each_node_to_the_smallest(spark):
    edges_df = build_shared_value_edges(
        spark.range(1000).selectExpr("id as node", "'same' as value")
    )
    assert collect_sorted(edges_df) == [(node, 0) for node in range(1, 1000)]


def test_find_new_rows_uses_null_safe_equality(spark):
    ddl = "id bigint, text string"
    incoming_df = create_small_df(spark, [(2, None), (2, "a"), (2, "a"), (3, "b")], ddl)
    existing_df = create_small_df(spark, [(1, "a"), (2, None), (3, "B"), (4, "b")], ddl)
    assert collect_sorted(find_new_rows(incoming_df, existing_df)) == [
        (2, "a"),
        (3, "b"),
    ]
    assert collect_sorted(
        existing_df.filter(build_range_filter(incoming_df, "id"))
    ) == [(2, None), (3, "B")]
    assert existing_df.filter(build_range_filter(incoming_df.limit(0), "id")).isEmpty()


def test_quotients_are_rounded_once_half_away_from_zero(spark):
    cases = [
        ("0.285", "1"),
        ("-0.285", "1"),
        ("1", "-200"),
        ("4999.996", "1000000"),
        ("2", "3"),
        ("1e24", "0.0007"),
    ]
    pairs = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in cases
    ]
    df = create_small_df(
        spark,
        [*pairs, (Decimal(1), Decimal(0))],
        "above decimal(38,4), below decimal(38,4)",
    )
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        context.quantize(context.divide(*pair), Decimal("0.01")) for pair in pairs
    ]
    assert [
        row[0] for row in df.selectExpr(rounded_quotient("above", "below", 2)).collect()
    ] == [*expected, None]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_quotients_are_exact_inside_and_outside_integer_range(spark, places):
    boundary = Decimal(10) ** (13 - places)
    unit = Decimal("0.0001")
    amounts = [
        sign * value
        for value in (
            unit,
            Decimal(8),
            Decimal(3),
            boundary - unit,
            boundary,
            10 * boundary,
        )
        for sign in (1, -1)
    ]
    pairs = [
        (numerator, denominator) for numerator in amounts for denominator in amounts
    ]
    df = create_small_df(spark, pairs, "above decimal(38,4), below decimal(38,4)")
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        context.quantize(context.divide(*pair), Decimal(10) ** -places)
        for pair in pairs
    ]
    assert [
        row[0]
        for row in df.selectExpr(rounded_quotient("above", "below", places)).collect()
    ] == expected


def test_repartitions_by_key_only_without_skew(spark, large_cluster):
    def repartition_by(key_expr: str):
        return repartition_if_balanced(
            spark.range(9000, numPartitions=10).selectExpr(f"{key_expr} as key"),
            ["key"],
        )

    assert (
        len(
            set(
                repartition_by("id % 3000")
                .selectExpr("key", "spark_partition_id()")
                .collect()
            )
        )
        == 3000
    )
    assert largest_task_share(repartition_by("if(id % 3 = 0, null, id)")) == 0.1


def test_text_helpers(spark):
    # Fictional names, in composed and decomposed Unicode forms.
    spellings = ["Zoë O'Neil", "ZOË ONEIL ", "zoe-o\\neil"]
    df = spark.range(1)
    assert set(
        df.selectExpr(
            *(fold_to_alphanumeric(text_literal(text)) for text in spellings)
        ).first()
    ) == {"zoeoneil"}
    reference, *candidates = (
        deletion_variants(text_literal(text))
        for text in ("marta", "martha", "marte", "mrata", "berta")
    )
    overlaps = df.selectExpr(
        *(f"arrays_overlap({reference}, {candidate})" for candidate in candidates)
    ).first()
    assert tuple(overlaps) == (True, True, True, False)
