"""Registry of ``tillhouse report`` jobs. Each reads a lake or a folder of extracts and returns one DataFrame."""

from tillhouse.baskets import centrality, itemsets
from tillhouse.bronze import conversion, staging
from tillhouse.customers import identity, lifecycle, ranking
from tillhouse.delivery import curve, lateness, waiting
from tillhouse.history import churn, point_in_time
from tillhouse.models import (
    behaviour,
    demand,
    late_delivery,
    matching,
    recommendations,
    repurchase,
)
from tillhouse.quality import consistency, key_guard, report, volumes
from tillhouse.sales import anomalies, arrivals, assortment, growth, margins, revenue
from tillhouse.sketches import distinct, heavy_keys, quantiles

REPORTS = {
    job.__name__: job
    for job in (
        anomalies.store_order_anomalies,
        arrivals.sales_arrival_lag,
        assortment.product_abc_classes,
        assortment.product_return_rates,
        behaviour.customer_behaviour_clusters,
        centrality.product_copurchase_rank,
        churn.history_column_churn,
        consistency.exchange_rate_audit,
        consistency.sales_order_reconciliation,
        consistency.sales_orphan_report,
        conversion.bronze_type_conversion,
        curve.delivery_time_curve,
        demand.demand_forecast,
        distinct.approx_distinct_buyers,
        distinct.approx_source_profile,
        growth.revenue_price_volume_mix,
        growth.store_like_for_like_growth,
        heavy_keys.approx_heavy_keys,
        identity.customer_identity_clusters,
        identity.customer_person_segmentation,
        itemsets.frequent_product_sets,
        itemsets.product_pair_affinity,
        key_guard.snapshot_key_guard,
        late_delivery.late_delivery_risk,
        lateness.delivery_by_destination,
        lateness.delivery_order_delay_rate,
        lifecycle.customer_cohort_retention,
        lifecycle.customer_order_sequence,
        lifecycle.late_arriving_customers,
        margins.discount_impact,
        margins.discount_response_fit,
        margins.top_products_by_margin,
        matching.customer_fuzzy_matching,
        point_in_time.customer_relocation_flows,
        point_in_time.customer_stale_attributes,
        point_in_time.sales_customer_at_order_time,
        point_in_time.sales_price_at_order_time,
        quantiles.approx_customer_segmentation,
        quantiles.approx_order_value_quantiles,
        ranking.customer_rfm_scores,
        ranking.customer_segment_migration,
        ranking.customer_spend_rank,
        ranking.top_customer_profile,
        recommendations.product_recommendations,
        report.quality_failure_details,
        report.source_quality_report,
        repurchase.customer_repurchase_propensity,
        revenue.revenue_restatements,
        revenue.sales_category_rollup,
        revenue.sales_performance_in_usd,
        revenue.store_revenue_growth,
        staging.staging_sales_view,
        volumes.source_load_volumes,
        waiting.delivery_open_backlog,
        waiting.delivery_working_days,
    )
}
