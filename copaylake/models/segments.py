"""Segment members by drug utilisation and cost."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import not_null
from copaylake.models.linear import log_size
from copaylake.silver.entities import standing_claims
from copaylake.sources.schemas import CLAIMS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feed


def segment_members(claims: DataFrame, segment_cnt: int = 5) -> DataFrame:
    """Return each member's unreversed claim count, cost totals and ``cost_segment`` (0 is the lowest usage).

    Segments are k-means clusters of the three log-transformed metrics. The log transform prevents a few
    high-cost members from dominating the clusters.
    """
    usage = (
        standing_claims(claims)
        .filter(not_null("member_sk"))
        .groupBy("member_sk")
        .agg(
            F.count("*").alias("claim_cnt"),
            money.sum_amounts("paid_amount").alias("paid_total"),
            money.sum_amounts("member_oop_amount").alias("oop_total"),
        )
    )
    usage = materialize(usage, "usage")
    if usage.isEmpty():
        return usage.withColumn("cost_segment", F.lit(0))

    features_df = usage.withColumn(
        "features", array_to_vector(F.array(*map(log_size, usage.columns[1:])))
    )
    model = KMeans(k=segment_cnt, maxIter=60, tol=0.01, seed=1).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_usage = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_usage), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *usage.columns, segment.cast("int").alias("cost_segment")
    )


def member_cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five segments, ordered from lowest to highest usage."""
    return segment_members(read_feed(spark, data_dir, CLAIMS))
