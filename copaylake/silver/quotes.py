"""Silver quotes, enriched with derived flags and with plan and drug attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import HIGH_COST_PRICE, as_flag, is_high_cost
from copaylake.functions.times import as_timestamp
from copaylake.operators.weights import weight_by_join_matches
from copaylake.privacy.columns import deidentify
from copaylake.sources.schemas import DRUGS, PLANS, QUOTES, get_declared_columns
from copaylake.sources.stores import FolderStore, publish, read_feeds

QUOTES_SILVER = "fact_price_quote_silver"

# The columns of the Silver table, in order.
_COLUMNS = """
    transaction_id patient_plan_type is_commercial is_dod plan_id metal_tier ndc drug_class
    therapeutic_area is_generic pharmacy_type requested_dosage requested_quantity price_quote
    prior_auth_required step_therapy_flag deductible_remaining oop_remaining high_cost_flag
    response_timestamp_utc
""".split()

# Maps each flag column to the plan type it indicates.
_PLAN_TYPE_FLAGS = {"is_commercial": "Commercial", "is_dod": "DoD"}


def flag_quotes(
    quotes: DataFrame, high_cost_price: float = HIGH_COST_PRICE
) -> DataFrame:
    """De-identify quotes and add Y/N plan type and high-cost flags."""
    derived = {
        flag: as_flag(F.col("patient_plan_type") == plan_type)
        for flag, plan_type in _PLAN_TYPE_FLAGS.items()
    }
    derived["high_cost_flag"] = as_flag(is_high_cost(high_cost_price))
    derived["response_timestamp_utc"] = as_timestamp(quotes, "response_timestamp_utc")
    conformed = deidentify(quotes, QUOTES).select(get_declared_columns(QUOTES))
    return conformed.withColumns(derived).withColumnRenamed("drug_ndc", "ndc")


def enrich_quotes(
    quotes: DataFrame,
    plans: DataFrame,
    drugs: DataFrame,
    high_cost_price: float = HIGH_COST_PRICE,
) -> DataFrame:
    """Build the Silver quotes by joining plan and drug attributes. ``quotes`` may be a streaming DataFrame.

    All quotes are retained: an unmatched plan or drug leaves its attributes null. Duplicate plan or drug
    keys fan out the matching quotes; the key uniqueness report identifies those keys.
    """
    dimensions = {
        "ndc": drugs.select("ndc", "drug_class", "therapeutic_area", "is_generic"),
        "plan_id": plans.select("plan_id", "metal_tier"),
    }
    enriched = flag_quotes(quotes, high_cost_price)
    for join_key, dimension in dimensions.items():
        enriched = enriched.join(dimension, join_key, "left")
    return enriched.select(_COLUMNS)


def build_weighted_quotes(
    quotes: DataFrame, plans: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Weight each flagged quote by its Silver row count, so Gold aggregates match those computed from Silver."""
    return weight_by_join_matches(
        weight_by_join_matches(flag_quotes(quotes), drugs, "ndc"), plans, "plan_id"
    )


def silver_price_quote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver quotes table."""
    quotes = FolderStore(spark, data_dir).read(QUOTES)
    plans, drugs = read_feeds(spark, data_dir, PLANS, DRUGS)
    return publish(QUOTES_SILVER, enrich_quotes(quotes, plans, drugs), output_dir)
