"""Analyze drug alternatives for savings, offer frequency and price outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import not_null
from copaylake.operators.joins import skew_join
from copaylake.operators.percentiles import (
    build_percentile_histogram,
    nearest_rank_percentile,
)
from copaylake.operators.rows import top_n_per_group
from copaylake.silver.entities import current_quotes
from copaylake.sources.schemas import ALTERNATIVES, QUOTES
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feed, read_feeds

_PRICE_BIN_WIDTH = 50.0


def find_cheapest_alternatives(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Return each transaction's current quote, adding its cheapest alternative if that costs less.

    Price ties are broken by the lowest ``alt_rank`` (nulls last), then the lowest row ID.
    """
    alt_cols = ["alt_row_id", "alt_drug_ndc", "alt_drug_type"]
    sort_key = F.struct(
        "alt_price_quote",
        F.col("alt_rank").isNull().alias("unranked"),
        "alt_rank",
        *alt_cols
    )
    cheapest = (
        alternatives.filter(not_null("transaction_id", "alt_price_quote"))
        .groupBy("transaction_id")
        .agg(F.min(sort_key).alias("cheapest"))
    )
    latest_quotes = current_quotes(quotes, "drug_ndc", "price_quote")
    best_alt = F.when(
        F.col("cheapest.alt_price_quote") < F.col("price_quote"), F.col("cheapest")
    )
    return (
        latest_quotes.join(cheapest, "transaction_id", "left")
        .select(
            *latest_quotes.columns,
            *(
                best_alt[column].alias(column)
                for column in [*alt_cols, "alt_price_quote"]
            )
        )
        .withColumn("savings", money.subtract_amounts("price_quote", "alt_price_quote"))
    )


def rank_drugs_by_savings(
    quotes: DataFrame, alternatives: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` quoted drugs per plan type by total savings from their cheapest alternatives.

    Negative offer prices are data errors and are excluded.
    """
    cheapest = (
        alternatives.filter("alt_price_quote >= 0")
        .groupBy("transaction_id")
        .agg(F.min("alt_price_quote").alias("cheapest"))
    )
    savings = money.subtract_amounts("price_quote", "cheapest")
    drug_savings = (
        current_quotes(quotes, "patient_plan_type", "drug_ndc", "price_quote")
        .join(cheapest, "transaction_id")
        .filter("drug_ndc IS NOT NULL AND cheapest < price_quote")
        .groupBy("patient_plan_type", "drug_ndc")
        .agg(
            F.count("*").alias("txn_cnt"),
            money.sum_amounts(savings).alias("savings_total"),
        )
    )
    order_by = [F.desc("savings_total"), F.asc("drug_ndc")]
    ranked = top_n_per_group(
        drug_savings, "patient_plan_type", order_by, top_n, "savings_rank"
    )
    return ranked.select(
        "patient_plan_type", "savings_rank", "drug_ndc", "txn_cnt", "savings_total"
    )


def find_price_outliers(
    alternatives: DataFrame, min_group_size: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return offers priced more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    Quartiles are exact and computed per drug and quantity. Groups with fewer than ``min_group_size``
    offers are too small to be reliable and are skipped.
    """
    group_cols = ["alt_drug_ndc", "alt_quantity"]
    price_col = "alt_price_quote"
    offers = alternatives.select("alt_row_id", *group_cols, price_col).filter(
        not_null(*group_cols, price_col)
    )
    quartiles = (
        build_percentile_histogram(
            offers.distinct(), group_cols, price_col, _PRICE_BIN_WIDTH
        )
        .groupBy(group_cols)
        .agg(
            F.sum("ranked").alias("peer_cnt"),
            nearest_rank_percentile(price_col, Fraction(1, 4)).alias("q1"),
            nearest_rank_percentile(price_col, Fraction(3, 4)).alias("q3"),
        )
        .filter(F.col("peer_cnt") >= min_group_size)
    )
    q1_cents, q3_cents, price_cents = (
        F.rint(money.to_cents(column)) for column in ("q1", "q3", price_col)
    )
    margin = (q3_cents - q1_cents) * iqr_multiplier
    is_within_bounds = price_cents.between(q1_cents - margin, q3_cents + margin)
    # Materialize the quartiles so their size is known. If they can be broadcast, the offers aren't shuffled.
    outliers = skew_join(
        offers, materialize(quartiles, "quartiles"), group_cols
    ).filter(~is_within_bounds)
    return outliers.select(*offers.columns, "peer_cnt", "q1", "q3").distinct()


def find_frequent_drugs(alternatives: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the drugs that account for at least ``min_share`` of all offers.

    Despite its name, ``approx_offer_cnt`` is exact. Map-side aggregation leaves one count per drug
    per task before the shuffle, which costs no more than a frequent-items sketch would.
    """
    offers = alternatives.filter(not_null("alt_drug_ndc"))
    counts = offers.groupBy("alt_drug_ndc").agg(F.count("*").alias("approx_offer_cnt"))
    counts = counts.withColumn(
        "total_offer_cnt", counts.agg(F.sum("approx_offer_cnt")).scalar()
    )
    return counts.filter(
        F.col("approx_offer_cnt") >= F.col("total_offer_cnt") * min_share
    )


def best_alternative_per_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended alternative for each transaction."""
    return find_cheapest_alternatives(
        *read_feeds(spark, data_dir, QUOTES, ALTERNATIVES)
    )


def top_savings_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten prescribed drugs per plan type by potential savings from switching."""
    return rank_drugs_by_savings(*read_feeds(spark, data_dir, QUOTES, ALTERNATIVES))


def alternative_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose price is an outlier for their drug and quantity."""
    return find_price_outliers(read_feed(spark, data_dir, ALTERNATIVES))


def approx_most_offered_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs most frequently offered as alternatives."""
    return find_frequent_drugs(read_feed(spark, data_dir, ALTERNATIVES))
