"""Predict a fill's member out-of-pocket cost and whether its claim will be reversed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import is_set, not_null
from copaylake.functions.times import utc_date
from copaylake.models.linear import (
    HOLDOUT_START,
    FeatureSpec,
    fit_logistic,
    fit_ridge,
    log_size,
)
from copaylake.operators.joins import skew_join
from copaylake.silver.entities import get_current_drugs
from copaylake.sources.schemas import CLAIMS, DRUGS, PLANS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feeds

# Imputed when the quantity is null or not positive.
_DEFAULT_QUANTITY = 30

_FILL_COLS = [
    "plan_sk",
    "ndc",
    "fill_date_utc",
    "quantity",
    "paid_amount",
    "member_oop_amount",
    "is_mail_order",
]


def get_paid_claims(claims: DataFrame, plans: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return claims that have a fill date and exactly one distinct paid row.

    Each claim is labelled with ``was_reversed`` and enriched with plan and drug attributes.
    """
    is_paid = F.col("claim_status") == "PAID"
    is_reversal = is_set("reversal_flag")
    paid_row = F.when(
        is_paid,
        F.struct(*(column for column in claims.columns if column != "claim_id")),
    )
    labelled = (
        claims.filter(is_paid | is_reversal)
        .groupBy("claim_id")
        .agg(
            F.min(paid_row).alias("least"),
            F.max(paid_row).alias("paid"),
            F.bool_or(is_reversal).alias("was_reversed"),
        )
        .filter("least = paid")
        .select(
            "claim_id", "was_reversed", *(f"paid.{column}" for column in _FILL_COLS)
        )
        .withColumn("fill_date", utc_date("fill_date_utc"))
        .filter(not_null("fill_date"))
        .join(plans.select("plan_sk", "plan_type", "metal_tier"), "plan_sk", "left")
    )
    return skew_join(labelled, get_current_drugs(drugs, "tier"), "ndc", "left")


def predict_out_of_pocket(
    claims: DataFrame,
    plans: DataFrame,
    drugs: DataFrame,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Return actual and predicted out-of-pocket amounts for paid, unreversed claims on or after ``holdout_start``.

    Each drug's unit price is estimated from earlier claims, giving the expected cost of a fill. A
    log-scale regression then learns the member's share of that cost by plan type, tier and quarter.
    The quarter matters because deductibles have not yet been met early in the year.
    """
    valid_claims = get_paid_claims(claims, plans, drugs).filter(
        "NOT was_reversed AND member_oop_amount >= 0"
    )
    fills = materialize(valid_claims, "fills")
    is_train = F.col("fill_date") < holdout_start
    log_quantity = F.log(
        F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(_DEFAULT_QUANTITY)
    )
    log_cost = F.log(F.col("paid_amount") + F.col("member_oop_amount"))
    unit_prices = (
        fills.filter(is_train)
        .groupBy("ndc")
        .agg(F.avg(log_cost - log_quantity).alias("log_unit_price"))
    )

    interactions = {
        "benefit": F.concat_ws("/", "plan_type", "metal_tier"),
        "cost_sharing": F.concat_ws("/", "plan_type", "tier"),
        "season": F.concat_ws("/", "plan_type", F.quarter("fill_date")),
        "tier_of_new_drug": F.when(
            F.col("log_unit_price").isNull(), F.coalesce("tier", F.lit(0))
        ),
    }
    examples = skew_join(
        fills, materialize(unit_prices, "prices"), "ndc", "left"
    ).withColumns(interactions)
    features = FeatureSpec(
        [*interactions, "is_mail_order"],
        {"price": F.col("log_unit_price"), "quantity": log_quantity},
    )
    model = fit_ridge(
        examples.filter(is_train), features, log_size("member_oop_amount")
    )
    return model.predict(examples.filter(~is_train), "log_oop").select(
        "claim_id",
        F.col("member_oop_amount").alias("actual_oop"),
        F.greatest(F.expm1("log_oop"), F.lit(0.0)).alias("predicted_oop"),
    )


def predict_reversals(
    claims: DataFrame,
    plans: DataFrame,
    drugs: DataFrame,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Return the label and predicted reversal probability for each paid claim on or after ``holdout_start``.

    Patients abandon prescriptions they find too expensive, so the out-of-pocket amount is the main
    feature. To avoid leakage, no feature uses information that is only available after payment.
    """
    examples = materialize(get_paid_claims(claims, plans, drugs), "claims")
    is_train = F.col("fill_date") < holdout_start
    log_oop = log_size("member_oop_amount")
    features = FeatureSpec(
        ["is_mail_order", "tier"],
        {"share": log_oop, "share_squared": log_oop * log_oop},
    )
    model = fit_logistic(examples.filter(is_train), features, F.col("was_reversed"))
    predictions = model.predict(examples.filter(~is_train), "reversal_probability")
    return predictions.select("claim_id", "was_reversed", "reversal_probability")


def claim_oop_model(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train the out-of-pocket model on historical claims and score the holdout set."""
    return predict_out_of_pocket(
        *read_feeds(spark, data_dir, CLAIMS, PLANS, DRUGS), holdout_start
    )


def claim_reversal_model(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train the reversal model on historical claims and score the holdout set."""
    return predict_reversals(
        *read_feeds(spark, data_dir, CLAIMS, PLANS, DRUGS), holdout_start
    )
