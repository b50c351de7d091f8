"""Generic switch rates: how often a quote has a cheaper generic alternative."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import null_as_false, is_generic_offer, not_null
from copaylake.gold.offers import compare_offers
from copaylake.gold.plan_prices import get_plan_columns
from copaylake.operators.joins import left_join_many, skew_join
from copaylake.operators.weights import row_weight, weight_by_join_matches
from copaylake.silver.members import find_member_join_key
from copaylake.sources.schemas import ALTERNATIVES, MEMBERS, QUOTES
from copaylake.sources.stores import FolderStore, publish, read_feeds

SWITCH_RATE = "generic_switch_rate_by_plan"


def flag_generic_switches(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Left join quotes to their alternatives, flagging generics and cheaper generics.

    A quote without alternatives yields one row with both flags false.
    """
    offers = _with_offer_type(alternatives).select(
        "transaction_id", "alt_price_quote", "alt_drug_type"
    )
    is_cheaper = null_as_false(F.col("alt_price_quote") < F.col("price_quote"))
    return (
        quotes.select("transaction_id", "price_quote", *get_plan_columns(quotes))
        .transform(left_join_many, offers, "transaction_id")
        .withColumn("is_generic_alt", is_generic_offer())
        .withColumn("is_cheaper_generic_switch", F.col("is_generic_alt") & is_cheaper)
    )


def switches_per_transaction(
    quotes: DataFrame, alternatives: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Compute (quote, cheaper generic) pairs per distinct transaction, by plan. ``quotes`` may be weighted.

    The rate can exceed 1: a transaction may have several such offers, and each counts once per row of
    ``members`` that the enrichment join would match. Without plan columns, quotes form a single ``_all`` group.
    """
    group_cols = get_plan_columns(quotes) or ["_all"]
    join_key = None if members is None else find_member_join_key(quotes, members)
    if join_key and join_key.column not in group_cols:
        quotes = weight_by_join_matches(quotes, members, join_key.column)
    valid_quotes = quotes.withColumn("_all", F.lit("ALL")).filter(not_null(*group_cols))
    pair_count = F.coalesce(F.sum(F.col("cheaper_cnt") * row_weight(quotes)), F.lit(0))
    counts = (
        compare_offers(valid_quotes, _filter_generics(alternatives), how="left")
        .groupBy(group_cols)
        .agg(
            F.count_distinct("transaction_id").alias("total_txn"),
            pair_count.alias("pairs"),
        )
    )
    if join_key and join_key.column in group_cols:
        # All quotes in a group match the same members, so weights can be applied after aggregation.
        counts = weight_by_join_matches(counts, members, join_key.column)
    switch_count = (F.col("pairs") * row_weight(counts)).alias("generic_switches")
    return _with_switch_rate(
        counts.select(*group_cols, "total_txn", switch_count), "generic_switches"
    )


def switchable_share(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Compute the fraction (0 to 1) of each plan's transactions with at least one cheaper generic.

    Comparing the minimum generic price to the maximum quoted price is equivalent and avoids a pairwise join.
    """
    group_cols = get_plan_columns(quotes)
    valid_quotes = quotes.filter(not_null(*group_cols))
    max_prices = valid_quotes.groupBy(*group_cols, "transaction_id").agg(
        F.max("price_quote").alias("dearest")
    )
    min_prices = (
        _filter_generics(alternatives)
        .groupBy("transaction_id")
        .agg(F.min("alt_price_quote").alias("cheapest"))
    )
    transactions = skew_join(max_prices, min_prices, "transaction_id", "left")
    switchable_count = F.count_if(F.col("cheapest") < F.col("dearest")).alias(
        "switch_txn"
    )
    counts = transactions.groupBy(group_cols).agg(
        F.count("transaction_id").alias("total_txn"), switchable_count
    )
    return _with_switch_rate(counts, "switch_txn")


def _with_offer_type(alternatives: DataFrame) -> DataFrame:
    """Add a null ``alt_drug_type`` if the column is missing, so no alternative counts as generic."""
    if "alt_drug_type" in alternatives.columns:
        return alternatives
    return alternatives.withColumn("alt_drug_type", F.lit(None).cast("string"))


def _filter_generics(alternatives: DataFrame) -> DataFrame:
    return _with_offer_type(alternatives).filter(is_generic_offer())


def _with_switch_rate(counts: DataFrame, switch_count_col: str) -> DataFrame:
    return counts.withColumn(
        "generic_switch_rate", F.try_divide(switch_count_col, "total_txn")
    )


def generic_switch_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the alternative is a cheaper generic for each quote-alternative pair."""
    bronze = FolderStore(spark, data_dir)
    return flag_generic_switches(bronze.read(QUOTES), bronze.read(ALTERNATIVES))


def generic_switch_rate_by_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of cheaper generic offers per transaction by plan, weighted by member count."""
    rates = switches_per_transaction(
        *read_feeds(spark, data_dir, QUOTES, ALTERNATIVES, MEMBERS)
    )
    return publish(SWITCH_RATE, rates, output_dir)


def generic_switch_rate_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cheaper generic offers per transaction across all quotes, regardless of plan."""
    quotes, alternatives = read_feeds(spark, data_dir, QUOTES, ALTERNATIVES)
    return switches_per_transaction(
        quotes.select("transaction_id", "price_quote"), alternatives
    )


def generic_switch_rate_by_plan_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each plan's transactions that were offered a cheaper generic."""
    return switchable_share(*read_feeds(spark, data_dir, QUOTES, ALTERNATIVES))
