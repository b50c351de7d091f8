"""Quarantine invalid rows with their failure reasons so they neither fail a load nor affect the KPIs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import null_as_false, is_blank
from copaylake.operators.joins import skew_join
from copaylake.silver.entities import request_time
from copaylake.sources.schemas import DRUGS, PLANS, QUOTES, REQUESTS
from copaylake.sources.stores import FolderStore, read_feed, read_feeds

# National Drug Code (NDC) in 5-4-2 format: labeler, product and package.
_NDC_PATTERN = r"\A[0-9]{5}-[0-9]{4}-[0-9]{2}\z"


def validate_rows(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding a ``reasons`` column to the invalid ones.

    ``rules`` maps each failure reason to the condition a valid row must meet. A null result counts as a failure.
    """
    violations = {
        reason: ~null_as_false(condition) for reason, condition in rules.items()
    }
    is_invalid = F.greatest(F.lit(False), *violations.values())
    reasons = F.array_compact(
        F.array(*(F.when(failed, reason) for reason, failed in violations.items()))
    )
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn("reasons", reasons)


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted requests with parsed timestamps and the quarantined requests with their raw values."""
    rules = {
        "no_transaction": ~is_blank(F.col("transaction_id")),
        "bad_time": request_time(requests).isNotNull(),
        "bad_ndc": F.col("ndc").rlike(_NDC_PATTERN),
        "bad_quantity": F.col("quantity") > 0,
        "bad_days_supply": F.col("days_supply") > 0,
    }
    accepted, quarantined = validate_rows(requests, rules)
    return accepted.withColumn("ts_request_utc", request_time(requests)), quarantined


def validate_quotes(
    quotes: DataFrame, plans: DataFrame, drugs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and quarantined quotes. Duplicate plan or drug keys don't cause fan-out."""
    rules = {
        "no_transaction": ~is_blank(F.col("transaction_id")),
        "no_time": F.col("response_timestamp_utc").isNotNull(),
        "bad_price": F.col("price_quote") >= 0,
        "bad_flag": F.col("prior_auth_required").isin("Y", "N")
        & F.col("step_therapy_flag").isin("Y", "N"),
        "unknown_plan": F.col("plan_listed"),
        "unknown_drug": F.col("drug_listed"),
    }
    drug_lookup = drugs.select(
        F.col("ndc").alias("drug_ndc"), F.lit(True).alias("drug_listed")
    ).distinct()
    plan_lookup = plans.select("plan_id", F.lit(True).alias("plan_listed")).distinct()
    joined = skew_join(
        skew_join(quotes, drug_lookup, "drug_ndc", "left"),
        plan_lookup,
        "plan_id",
        "left",
    )
    accepted, quarantined = validate_rows(joined, rules)
    return accepted.select(quotes.columns), quarantined.select(
        *quotes.columns, "reasons"
    )


def _write_validation_results(
    feed: str, accepted: DataFrame, quarantined: DataFrame, output_dir: str | None
) -> DataFrame:
    tables = {f"{feed}_accepted": accepted, f"{feed}_quarantine": quarantined}
    return FolderStore.at(accepted.sparkSession, output_dir).write_all(tables)[
        f"{feed}_quarantine"
    ]


def request_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accepted and quarantined requests, and return the quarantined ones with their failure reasons."""
    accepted, quarantined = validate_requests(read_feed(spark, data_dir, REQUESTS))
    quarantine_table = _write_validation_results(
        REQUESTS, accepted, quarantined, output_dir
    )
    return quarantine_table.select(
        "transaction_id", "ts_request_utc", "ndc", "quantity", "days_supply", "reasons"
    )


def quote_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accepted and quarantined quotes, and return the quarantined ones with their failure reasons."""
    accepted, quarantined = validate_quotes(
        *read_feeds(spark, data_dir, QUOTES, PLANS, DRUGS)
    )
    quarantine_table = _write_validation_results(
        QUOTES, accepted, quarantined, output_dir
    )
    return quarantine_table.select(
        "transaction_id",
        "plan_id",
        "drug_ndc",
        "price_quote",
        "response_timestamp_utc",
        "reasons",
    )
