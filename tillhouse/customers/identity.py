"""Rule-based customer identity resolution. See ``models.matching`` for learned fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import REVENUE, total
from tillhouse.functions.sql import named_columns
from tillhouse.functions.text import normalize_text
from tillhouse.inputs import read_current_rows
from tillhouse.marts.definitions import TOP_SEGMENT, with_customer_segment
from tillhouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tillhouse.storage.scratch import materialize

# Accounts with the same birthday are linked if they also match on both columns of any of these pairs.
MATCH_COLUMN_PAIRS = (("given_name", "surname"), ("street_address", "zip_code"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Assign each account to a cluster identified by its smallest key, ignoring case and surrounding spaces."""
    match_key_exprs = ", ".join(
        f"struct({rule_id} as rule, {normalize_text(first_col)} as first, {normalize_text(second_col)} as second, birthday)"
        for rule_id, (first_col, second_col) in enumerate(MATCH_COLUMN_PAIRS)
    )
    accounts = materialize(
        customers.selectExpr(
            "customer_key as node", f"array({match_key_exprs}) as marks"
        )
    )
    match_keys = accounts.selectExpr("node", "explode(marks) as value").filter(
        "value.first is not null and value.second is not null and value.birthday is not null"
    )
    clusters = connected_components(
        accounts.select("node"), build_shared_value_edges(match_keys)
    )
    return clusters.toDF("customer_key", "cluster_key", "cluster_size")


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster current accounts transitively by matching birthday plus either name or address."""
    return identity_clusters(*read_current_rows(spark, source_dir, "customer"))


def customer_person_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign the top-10% segment per person instead of per account, among known customers with sales.

    ``is_promoted`` flags top customers that an account-level ranking misses because their spend is split.
    """
    sales, customers = read_current_rows(spark, source_dir, "sales", "customer")
    account_spend = sales.groupBy("customer_key").agg(
        *named_columns(total_spend=total(REVENUE))
    )
    account_segments = with_customer_segment(
        account_spend.join(identity_clusters(customers), "customer_key")
    )
    person_spend = account_segments.groupBy(
        *named_columns(customer_key="cluster_key")
    ).agg(
        *named_columns(
            buying_accounts="count(*)",
            total_spend=total("total_spend"),
            has_top_account=f"bool_or(customer_segment = '{TOP_SEGMENT}')",
        )
    )
    return with_customer_segment(person_spend).selectExpr(
        "customer_key as person_key",
        "buying_accounts",
        "total_spend",
        "customer_segment",
        f"customer_segment = '{TOP_SEGMENT}' and not has_top_account as is_promoted",
    )
