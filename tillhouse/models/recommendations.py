"""Personalized product recommendations.

A customer is modelled as choosing a subcategory by affinity, then a product within it by popularity.
Affinity is the customer's subcategory distribution, smoothed toward the global one with a learned weight.

Products rank the same for all customers within a subcategory, and likewise across the subcategories a
customer has never bought from. The exact top ten therefore come from the top of a few ranked product groups
(the ``shelf`` column), and no customer is ever scored against the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import date_literal, named_columns
from tillhouse.inputs import open_tables
from tillhouse.models.common import Scored, held_out_from, reported
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize
from tillhouse.tables import LINE_KEY

NUM_RECOMMENDATIONS = 10
# Candidate blend weights: the number of purchases a customer needs to outweigh the global distribution.
BLENDS = (0.25, 0.5, 1, 2, 4, 8, 16, 32, 64, 256, 4096)
PURCHASE_KEY = ("customer_key", "product_key")
# Every product belongs to two groups: its subcategory and the full catalogue.
PRODUCT_GROUPS_EXPR = (
    "stack(2, coalesce(string(sub_category_key), 'none'), 'all') as shelf"
)


def recommend(
    sales: DataFrame,
    products: DataFrame,
    cutoff: date | None,
    top_k: int = NUM_RECOMMENDATIONS,
) -> Scored:
    """Recommend products that a customer had not bought before ``cutoff``. The baseline ranks by popularity."""
    lines = sales.filter(
        "customer_key is not null and order_date is not null and quantity > 0"
    )
    purchases = materialize(
        skew_aware_join(
            lines,
            products.select("product_key", "sub_category_key"),
            "product_key",
            LINE_KEY,
        )
        .groupBy(*PURCHASE_KEY, "sub_category_key")
        .agg(*named_columns(is_known=f"min(order_date) < {date_literal(cutoff)}"))
    )
    rank_template = (
        "row_number() over (partition by customer_key order by {} desc, product_key)"
    )
    ranked = materialize(
        _generate_candidates(purchases.filter("is_known"), top_k)
        .select(
            "*",
            *named_columns(
                suggestion_rank=rank_template.format("score"),
                baseline_rank=rank_template.format("buyers"),
            ),
        )
        .filter(f"least(suggestion_rank, baseline_rank) <= {top_k}")
    )
    metrics = (
        ranked.join(purchases.filter("not is_known"), list(PURCHASE_KEY), "left_semi")
        .groupBy("customer_key")
        .agg(
            *named_columns(
                best="min(suggestion_rank)", baseline_best="min(baseline_rank)"
            )
        )
        .agg(
            *named_columns(
                hits=f"count_if(best <= {top_k})",
                baseline_hits=f"count_if(baseline_best <= {top_k})",
            )
        )
    )
    recommendations = ranked.filter(f"suggestion_rank <= {top_k}")
    return Scored(
        recommendations.select(
            "customer_key", "suggestion_rank", "product_key", "score"
        ),
        metrics.first().asDict(),
    )


def _generate_candidates(known: DataFrame, top_k: int) -> DataFrame:
    """Score the first ``top_k`` or more unpurchased products in each group that a customer has bought from.

    Each window and list contains a product at most once, so their sizes are bounded by the catalogue.
    """
    total_purchases = max(known.count(), 1)
    group_purchases = known.selectExpr(*PURCHASE_KEY, PRODUCT_GROUPS_EXPR)
    group_rankings = materialize(
        group_purchases.groupBy("shelf", "product_key")
        .agg(*named_columns(buyers="count(*)"))
        .selectExpr(
            "*",
            "row_number() over (partition by shelf order by buyers desc, product_key) as place",
            f"sum(buyers) over (partition by shelf) / {total_purchases} as shelf_share",
        )
    )
    customer_groups = (
        group_purchases.repartition("customer_key")
        .groupBy("customer_key", "shelf")
        .agg(
            *named_columns(owned="collect_list(product_key)", on_shelf="int(count(*))")
        )
        .selectExpr("*", "max(on_shelf) over (partition by customer_key) as overall")
    )
    blend_weight = _fit_blend_weight(
        customer_groups,
        group_rankings.filter("place = 1").select("shelf", "shelf_share"),
    )
    candidate_ranks = customer_groups.selectExpr(
        "*", f"explode(sequence(1, on_shelf + {top_k})) as place"
    )
    affinity = f"(if(shelf = 'all', 0, on_shelf / shelf_share) + {blend_weight}D) / (overall + {blend_weight}D)"
    return (
        skew_aware_join(
            candidate_ranks, group_rankings, ["shelf", "place"], ["customer_key"]
        )
        .filter("not array_contains(owned, product_key)")
        .groupBy(*PURCHASE_KEY)
        .agg(
            *named_columns(
                buyers="max(buyers)",
                score=f"max({affinity} * buyers / {total_purchases})",
            )
        )
    )


def _fit_blend_weight(customer_groups: DataFrame, group_shares: DataFrame) -> float:
    """Select the blend weight that maximizes the leave-one-out log-likelihood of each purchase's subcategory."""
    log_likelihoods = skew_aware_join(
        customer_groups.filter("shelf <> 'all'"),
        group_shares,
        "shelf",
        ["customer_key"],
    ).selectExpr(
        *(
            f"coalesce(sum(on_shelf * ln((on_shelf - 1 + {weight} * shelf_share) / (overall - 1 + {weight}))), 0)"
            for weight in BLENDS
        )
    )
    return max(zip(log_likelihoods.first(), BLENDS))[1]


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend ten new products per customer, training on all purchases before the last 180 days."""
    source = open_tables(spark, source_dir)
    sales, products = source.current_of("sales", "product")
    return reported(
        "recommendations",
        recommend(sales, products, held_out_from(source.latest_load("sales"))),
    )
