"""Customer segmentation using k-means on recency, order count and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.ranking import buyer_activity
from tillhouse.inputs import open_tables
from tillhouse.models.common import Scored, reported
from tillhouse.storage.scratch import materialize

NUM_SEGMENTS = 5
RFM_FEATURES = tuple(
    f"log1p(greatest(double({name}), 0))"
    for name in ("recency_days", "order_count", "spend")
)


def cluster_buyers(activity: DataFrame, num_segments: int = NUM_SEGMENTS) -> Scored:
    """Cluster buyers on log-transformed, standardised RFM features. Cluster ids are ordered by ascending spend."""
    buyers = materialize(activity)
    count, *feature_stats = buyers.selectExpr(
        "count(*)",
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in RFM_FEATURES
        ),
    ).first()
    scaled_features = [
        f"({expr} - {mean}D) / {stddev}D"
        for expr, (mean, stddev, has_variance) in zip(RFM_FEATURES, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return Scored(
            buyers.selectExpr("*", "0 as cluster_id"), {"explained_variance": None}
        )

    features_df = buyers.select(
        array_to_vector(F.expr(f"array({', '.join(scaled_features)})")).alias(
            "features"
        )
    )
    model = KMeans(k=num_segments, seed=1, maxIter=50, tol=0.01).fit(features_df)
    centroids = sorted(model.clusterCenters(), key=lambda centroid: centroid[-1])
    distances = ", ".join(
        " + ".join(
            f"pow({expr} - {coord}D, 2)"
            for expr, coord in zip(scaled_features, centroid)
        )
        for centroid in centroids
    )
    clustered_df = buyers.selectExpr(
        "*", f"array({distances}) as distances"
    ).selectExpr(
        *buyers.columns,
        "int(array_position(distances, array_min(distances)) - 1) as cluster_id",
    )
    return Scored(
        clustered_df,
        {
            "explained_variance": 1
            - model.summary.trainingCost / (count * len(scaled_features))
        },
    )


def customer_behaviour_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster buyers into five segments, as a more granular alternative to the top-10% label.

    Return one row per buyer, with the three RFM measures used for clustering. Cluster 0 has the lowest spend.
    """
    return reported(
        "behaviour clusters",
        cluster_buyers(buyer_activity(open_tables(spark, source_dir))),
    )
