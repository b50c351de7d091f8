"""Potential savings from covered alternatives relative to the quoted drug."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.gold.offers import compare_offers
from copaylake.operators.weights import row_weight
from copaylake.silver.quotes import enrich_quotes, build_weighted_quotes
from copaylake.sources.schemas import ALTERNATIVES, DRUGS, PLANS, QUOTES
from copaylake.sources.stores import publish, read_feed, read_feeds

SAVINGS_DETAIL = "alt_savings_detail"
SAVINGS_SUMMARY = "alt_savings_summary"


def savings_detail(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Return one row per Silver quote and alternative in the same transaction. Savings may be negative."""
    requested = quotes.select(
        "transaction_id", "patient_plan_type", "plan_id", "ndc", "price_quote"
    )
    requested = requested.withColumnsRenamed(
        {"ndc": "requested_ndc", "price_quote": "requested_price"}
    )
    offers = alternatives.select(
        "transaction_id",
        "alt_drug_ndc",
        "alt_drug_name",
        "alt_drug_type",
        "alt_price_quote",
    )
    pairs = requested.join(offers, "transaction_id")
    return pairs.selectExpr(
        "*", "requested_price - alt_price_quote AS potential_savings"
    )


def summarize_detail(detail: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`savings_detail` by plan type and alternative drug type.

    Each mean ignores nulls independently, so mean savings may not equal the difference of the mean prices.
    """
    return detail.groupBy("patient_plan_type", "alt_drug_type").agg(
        money.mean("requested_price").alias("avg_requested_price"),
        money.mean("alt_price_quote").alias("avg_alt_price"),
        money.mean("potential_savings").alias("avg_potential_savings"),
        F.count_if(F.col("potential_savings") > 0).alias("positive_savings_cases"),
        F.count_distinct("transaction_id").alias("txn_cnt"),
    )


def savings_summary(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Compute the :func:`summarize_detail` result without building detail rows. ``quotes`` may be weighted."""
    offer_metrics = compare_offers(quotes, alternatives, by=["alt_drug_type"])
    quote_cents = money.to_cents("price_quote")

    def weighted_sum(metric: Column) -> Column:
        return F.sum(metric * row_weight(quotes))

    def weighted_mean(cents: Column, pair_count: Column) -> Column:
        return F.try_divide(
            weighted_sum(cents),
            weighted_sum(F.when(cents.isNotNull(), pair_count)) * 100.0,
        )

    offer_count = F.col("offer_cnt")
    priced_count = F.col("priced_cnt")
    offer_cents = F.col("offer_cents")
    return offer_metrics.groupBy("patient_plan_type", "alt_drug_type").agg(
        weighted_mean(quote_cents * offer_count, offer_count).alias(
            "avg_requested_price"
        ),
        weighted_mean(offer_cents, priced_count).alias("avg_alt_price"),
        weighted_mean(quote_cents * priced_count - offer_cents, priced_count).alias(
            "avg_potential_savings"
        ),
        F.coalesce(weighted_sum(F.col("cheaper_cnt")), F.lit(0)).alias(
            "positive_savings_cases"
        ),
        F.count_distinct("transaction_id").alias("txn_cnt"),
    )


def alt_savings_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of potential savings for each quote-alternative pair."""
    quotes = enrich_quotes(*read_feeds(spark, data_dir, QUOTES, PLANS, DRUGS))
    alternatives = read_feed(spark, data_dir, ALTERNATIVES)
    return publish(SAVINGS_DETAIL, savings_detail(quotes, alternatives), output_dir)


def alt_savings_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of mean prices and savings by plan type and alternative drug type."""
    quotes = build_weighted_quotes(*read_feeds(spark, data_dir, QUOTES, PLANS, DRUGS))
    alternatives = read_feed(spark, data_dir, ALTERNATIVES)
    return publish(SAVINGS_SUMMARY, savings_summary(quotes, alternatives), output_dir)
