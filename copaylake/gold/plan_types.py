"""KPIs by plan type, computed from Silver quotes or equivalent weighted quotes.

A flag's ``_cnt`` column counts Silver rows, whereas ``txn_cnt`` counts distinct transactions, so
duplicate or repriced quotes increase only the former.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import is_set, not_null
from copaylake.operators.weights import row_weight, weighted_count
from copaylake.silver.quotes import build_weighted_quotes
from copaylake.sources.schemas import DRUGS, PLANS, QUOTES
from copaylake.sources.stores import publish, read_feed, read_feeds

OUT_OF_POCKET = "avg_oop_by_plan_type"
PRIOR_AUTH = "prior_auth_rates_by_plan_type"


def out_of_pocket(quotes: DataFrame) -> DataFrame:
    """Compute the mean quoted price and high-cost quote count by plan type."""
    return _aggregate_by_plan_type(
        quotes,
        avg_price_quote=money.mean("price_quote", row_weight(quotes)),
        high_cost_txn_cnt=weighted_count(quotes, is_set("high_cost_flag")),
    )


def prior_auth_counts(quotes: DataFrame) -> DataFrame:
    """Count quotes that require prior authorization, by plan type."""
    return _aggregate_by_plan_type(
        quotes, pa_required_cnt=weighted_count(quotes, is_set("prior_auth_required"))
    )


def step_therapy_counts(quotes: DataFrame) -> DataFrame:
    """Count quotes that require step therapy (trying another drug first), by plan type."""
    return _aggregate_by_plan_type(
        quotes, step_therapy_cnt=weighted_count(quotes, is_set("step_therapy_flag"))
    )


def restriction_rates(quotes: DataFrame) -> DataFrame:
    """Compute the fractions of transactions that require prior authorization, step therapy, or either.

    Numerator and denominator both count transactions, so rates stay in [0, 1] even with duplicate quotes.
    """
    needs_pa = is_set("prior_auth_required")
    needs_step = is_set("step_therapy_flag")
    conditions = {
        "pa_rate": needs_pa,
        "step_therapy_rate": needs_step,
        "restricted_rate": needs_pa | needs_step,
    }
    return (
        quotes.filter(not_null("transaction_id"))
        .groupBy("patient_plan_type", "transaction_id")
        .agg(
            *(
                F.bool_or(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("patient_plan_type")
        .agg(
            F.count("*").alias("txn_cnt"),
            *(F.avg(name).alias(name) for name in conditions)
        )
    )


def _aggregate_by_plan_type(quotes: DataFrame, **metrics: Column) -> DataFrame:
    metrics["txn_cnt"] = F.count_distinct("transaction_id")
    return quotes.groupBy("patient_plan_type").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def avg_oop_by_plan_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of mean out-of-pocket price, high-cost quote count and transaction count by plan type."""
    quotes = build_weighted_quotes(*read_feeds(spark, data_dir, QUOTES, PLANS, DRUGS))
    return publish(OUT_OF_POCKET, out_of_pocket(quotes), output_dir)


def prior_auth_rates_by_plan_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of prior authorization quote counts and transaction counts by plan type."""
    quotes = build_weighted_quotes(*read_feeds(spark, data_dir, QUOTES, PLANS, DRUGS))
    return publish(PRIOR_AUTH, prior_auth_counts(quotes), output_dir)


def step_therapy_rates_by_plan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step therapy quote counts and transaction counts by plan type."""
    return step_therapy_counts(
        build_weighted_quotes(*read_feeds(spark, data_dir, QUOTES, PLANS, DRUGS))
    )


def restriction_rates_by_plan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction-level prior authorization and step therapy rates by plan type."""
    return restriction_rates(read_feed(spark, data_dir, QUOTES))
