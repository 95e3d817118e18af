"""Repurchase propensity: the probability that a customer orders again within 180 days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import date_literal, named_columns
from tillhouse.inputs import open_tables
from tillhouse.models.common import (
    HELD_OUT_DAYS,
    Scored,
    fit_probability,
    held_out_from,
    reported,
)
from tillhouse.storage.scratch import materialize

FEATURES = (
    "log1p(recency_days div 7)",
    "log1p(tenure_days div 30)",
    "round(ln(orders), 1)",
    "round(log1p(recent_orders), 1)",
)
# The prior assumes that the odds decrease with time since the last order.
PRIOR_LOG_ODDS = "-log1p(recency_days div 7 / 26)"


def build_buyer_periods(orders: DataFrame, cutoff: date | None) -> DataFrame:
    """Build customer features as of the start of each period, labelled by whether the customer ordered in it.

    Period 0 starts at the cutoff. Earlier periods are contiguous, do not overlap it (avoiding leakage), and cover
    the full order history. An order is replicated only for the periods that end after it.
    """
    period_start = f"date_sub({date_literal(cutoff)}, {HELD_OUT_DAYS} * period)"
    order_period = f"greatest(int(ceil(datediff({date_literal(cutoff)}, order_date) / {HELD_OUT_DAYS})), 0)"
    return (
        orders.filter("customer_key is not null and order_date is not null")
        .selectExpr(
            "customer_key",
            "order_date",
            f"explode(sequence(0, {order_period})) as period",
        )
        .selectExpr(
            "customer_key", "period", f"datediff({period_start}, order_date) as age"
        )
        .groupBy("customer_key", "period")
        .agg(
            *named_columns(
                recency_days="min(age) filter (where age > 0)",
                tenure_days="max(age)",
                orders="count_if(age > 0)",
                recent_orders=f"count_if(age > 0 and age <= {HELD_OUT_DAYS})",
                repurchased=f"bool_or(age <= 0 and age > -{HELD_OUT_DAYS})",
            )
        )
        .filter("orders > 0")
    )


def score_repurchase(orders: DataFrame, cutoff: date | None) -> Scored:
    """Score every customer who ordered before ``cutoff``. The baseline ranks them by recency."""
    periods = materialize(build_buyer_periods(orders, cutoff))
    probability = fit_probability(
        periods.filter("period > 0"), "repurchased", PRIOR_LOG_ODDS, FEATURES
    )
    scored = periods.filter("period = 0").selectExpr(
        "*", f"{probability} as repurchase_probability"
    )
    metrics = _compute_roc_auc(
        scored,
        roc_area="round(repurchase_probability, 4)",
        baseline_roc_area="-recency_days",
    )
    return Scored(
        scored.select("customer_key", "repurchased", "repurchase_probability"), metrics
    )


def _compute_roc_auc(scored: DataFrame, **scores: str) -> dict[str, float | None]:
    """Compute ROC AUC for each score expression, counting ties as half. Scores must have bounded cardinality."""
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in scores.items()
    )
    auc_by_name = (
        scored.selectExpr(
            "repurchased", f"stack({len(scores)}, {stack_args}) as (name, score)"
        )
        .groupBy("name", "score")
        .agg(
            *named_columns(
                back="double(count_if(repurchased))",
                gone="double(count_if(not repurchased))",
            )
        )
        .selectExpr(
            "*",
            "sum(gone) over (partition by name order by score) - gone / 2 as beaten",
        )
        .groupBy("name")
        .agg(
            *named_columns(area="try_divide(sum(back * beaten), sum(back) * sum(gone))")
        )
    )
    return dict.fromkeys(scores) | dict(auc_by_name.collect())


def customer_repurchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each existing customer's probability of ordering in the last 180 days, training on earlier periods."""
    source = open_tables(spark, source_dir)
    cutoff = held_out_from(source.latest_load("orders"))
    return reported(
        "repurchase propensity", score_repurchase(source.current("orders"), cutoff)
    )
