"""Reproducible samples of quotes for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import not_null
from copaylake.operators.joins import null_safe_join
from copaylake.operators.profile import preview
from copaylake.operators.rows import top_n_per_group
from copaylake.sources.schemas import QUOTES
from copaylake.sources.stores import read_feed


def sample_transactions(quotes: DataFrame, sample_size: int = 100) -> DataFrame:
    """Return a stratified sample of ``sample_size`` transactions per plan type, with the population counts.

    Transactions are selected in order of the SHA-256 hash of their ID. This is effectively random,
    needs no seed, and is reproducible in any tool.
    """
    stratum = "patient_plan_type"
    population = (
        quotes.select(stratum, "transaction_id")
        .filter(not_null("transaction_id"))
        .distinct()
    )
    sampled = top_n_per_group(
        population, stratum, [F.sha2("transaction_id", 256)], sample_size, "draw_no"
    )
    population_counts = population.groupBy(stratum).agg(
        F.count("*").alias("population_cnt")
    )
    return null_safe_join(
        sampled.select(stratum, "draw_no", "transaction_id"),
        population_counts,
        [stratum],
    )


def quote_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five quotes, ordered by transaction ID."""
    return preview(read_feed(spark, data_dir, QUOTES))


def audit_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 transactions per plan type for a manual audit."""
    return sample_transactions(read_feed(spark, data_dir, QUOTES))
