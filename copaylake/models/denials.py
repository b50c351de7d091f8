"""Predict at submission time whether a prior authorisation's first decision will be a denial."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date
from copaylake.models.linear import HOLDOUT_START, FeatureSpec, fit_logistic
from copaylake.operators.joins import skew_join
from copaylake.silver.entities import get_current_drugs
from copaylake.sources.schemas import DRUGS, PLANS, PRIOR_AUTHS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feeds


def get_decided_cases(prior_auths: DataFrame) -> DataFrame:
    """Return one row per case with a timestamped decision, including its request attributes and submission date.

    ``was_denied`` reflects the first decision. An approval and a denial with the same timestamp count as a denial.
    """
    timestamped = prior_auths.filter(
        not_null("request_timestamp_utc", "decision_timestamp_utc")
    )
    decisions = timestamped.filter(F.col("decision_status").isin("APPROVED", "DENIED"))
    decision_ts = F.col("decision_timestamp_utc")
    first_denial_ts = F.min(F.when(F.col("decision_status") == "DENIED", decision_ts))
    return decisions.groupBy("pa_request_id").agg(
        utc_date(F.min("request_timestamp_utc")).alias("submitted"),
        first_denial_ts.eqNullSafe(F.min(decision_ts)).alias("was_denied"),
        *(
            F.min(column).alias(column)
            for column in ("request_channel", "reason_code", "plan_sk", "ndc")
        ),
    )


def predict_denials(
    prior_auths: DataFrame,
    plans: DataFrame,
    drugs: DataFrame,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Return the label and predicted denial probability for each case submitted on or after ``holdout_start``."""
    cases = get_decided_cases(prior_auths).join(
        plans.select("plan_sk", "plan_type"), "plan_sk", "left"
    )
    examples = materialize(
        skew_join(cases, get_current_drugs(drugs, "tier"), "ndc", "left"), "cases"
    )
    is_train = F.col("submitted") < holdout_start
    features = FeatureSpec(["request_channel", "reason_code", "plan_type", "tier"])
    model = fit_logistic(examples.filter(is_train), features, F.col("was_denied"))
    predictions = model.predict(examples.filter(~is_train), "denial_probability")
    return predictions.select("pa_request_id", "was_denied", "denial_probability")


def pa_denial_model(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train the denial model on historical cases and score the holdout set."""
    return predict_denials(
        *read_feeds(spark, data_dir, PRIOR_AUTHS, PLANS, DRUGS), holdout_start
    )
