"""Silver alternatives: the alternative drugs offered with a quote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.operators.joins import left_join_many
from copaylake.privacy.columns import deidentify
from copaylake.silver.quotes import enrich_quotes
from copaylake.sources.schemas import (
    ALTERNATIVES,
    DRUGS,
    PLANS,
    QUOTES,
    get_declared_columns,
)
from copaylake.sources.stores import FolderStore, publish, read_feed, read_feeds

ALTERNATIVES_SILVER = "fact_covered_alternative_silver"


def conform_alternatives(alternatives: DataFrame) -> DataFrame:
    """Select exactly the declared columns of the alternatives, leaving rows and values unchanged."""
    return deidentify(alternatives, ALTERNATIVES).select(
        get_declared_columns(ALTERNATIVES)
    )


def join_silver_quotes(
    silver_alternatives: DataFrame, silver_quotes: DataFrame
) -> DataFrame:
    """Left join each alternative to every Silver quote with the same transaction ID."""
    quote_attributes = silver_quotes.select(
        "transaction_id",
        "patient_plan_type",
        "plan_id",
        "metal_tier",
        F.col("ndc").alias("requested_ndc"),
        "drug_class",
        F.col("price_quote").alias("requested_price"),
        "response_timestamp_utc",
    )
    return left_join_many(silver_alternatives, quote_attributes, "transaction_id")


def silver_covered_alternative(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver alternatives table."""
    alternatives = FolderStore(spark, data_dir).read(ALTERNATIVES)
    return publish(ALTERNATIVES_SILVER, conform_alternatives(alternatives), output_dir)


def silver_alt_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver table of alternatives enriched with their quote's plan, drug and price."""
    alternatives = conform_alternatives(read_feed(spark, data_dir, ALTERNATIVES))
    quotes = enrich_quotes(*read_feeds(spark, data_dir, QUOTES, PLANS, DRUGS))
    return publish(
        "alt_enriched_silver", join_silver_quotes(alternatives, quotes), output_dir
    )
