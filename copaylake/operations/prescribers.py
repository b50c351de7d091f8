"""Prescriber peer comparison metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import is_high_cost, is_set
from copaylake.operators.joins import null_safe_join, skew_join
from copaylake.operators.running import build_cumulative_histogram
from copaylake.silver.entities import get_current_drugs, get_live_requests
from copaylake.sources.schemas import DRUGS, PRESCRIBERS, QUOTES, REQUESTS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feeds

_RATE_BIN_WIDTH = 0.001


def build_generic_scorecard(
    requests: DataFrame, prescribers: DataFrame, drugs: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Count total, generic and high-cost live transactions for each known prescriber.

    ``specialty_rank`` ranks prescribers within a specialty by generic rate, with ties sharing a
    rank. It is computed from a histogram of the rates to avoid sorting a large specialty in one task.
    """
    high_cost_txns = (
        quotes.filter(is_high_cost())
        .select("transaction_id", F.lit(True).alias("costly"))
        .distinct()
    )
    transactions = (
        skew_join(
            get_live_requests(requests),
            get_current_drugs(drugs, "is_generic"),
            "ndc",
            "left",
        )
        .groupBy("prescriber_sk", "transaction_id")
        .agg(F.bool_or(is_set("is_generic")).alias("generic"))
    )
    counts = (
        skew_join(transactions, high_cost_txns, "transaction_id", "left")
        .groupBy("prescriber_sk")
        .agg(
            F.count("*").alias("txn_cnt"),
            F.count_if("generic").alias("generic_cnt"),
            F.count_if("costly").alias("high_cost_cnt"),
        )
        .withColumn("generic_rate", F.col("generic_cnt") / F.col("txn_cnt"))
    )
    specialties = prescribers.select("prescriber_sk", "specialty")
    scores = materialize(specialties.join(counts, "prescriber_sk"), "scores")

    higher_rate_count = F.col("peers_total") - F.col("peers_before") - F.col("peers")
    ranks = build_cumulative_histogram(
        scores, ["specialty"], "generic_rate", _RATE_BIN_WIDTH, peers=F.lit(1)
    ).select(
        "specialty",
        "generic_rate",
        (higher_rate_count + 1).cast("int").alias("specialty_rank"),
    )
    return null_safe_join(scores, ranks, ["specialty", "generic_rate"])


def prescriber_generic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prescribers within their specialty by generic request rate."""
    return build_generic_scorecard(
        *read_feeds(spark, data_dir, REQUESTS, PRESCRIBERS, DRUGS, QUOTES)
    )
