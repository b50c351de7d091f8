"""Check paid fills against step-therapy rules, which require another drug to be tried first."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.formulary.rules import get_active_rules
from copaylake.functions.flags import is_set, not_null
from copaylake.functions.times import utc_date
from copaylake.operators.intervals import split_overlapping_ranges
from copaylake.operators.joins import skew_join
from copaylake.operators.rows import max_row_per_key
from copaylake.silver.entities import get_current_drugs, get_unreversed_claim_rows
from copaylake.sources.schemas import CLAIMS, DRUGS, PLANS, PRIOR_AUTHS, RULES
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feeds

# Lookback period for qualifying prior fills.
LOOK_BACK_DAYS = 180


def check_step_therapy(
    claims: DataFrame,
    rules: DataFrame,
    prior_auths: DataFrame,
    plans: DataFrame,
    drugs: DataFrame,
) -> DataFrame:
    """Assign the first matching ``verdict`` to each paid, unreversed fill subject to a step-therapy rule.

    ``step_met``: the member filled a different generic in the same class, most recently on ``last_step_date``.
    ``approved``: an exception was granted by the fill date. ``continuing``: the member recently filled this drug.
    Otherwise ``unmet``. Fill history is pre-aggregated by day to avoid a self-join on individual fills.
    """
    fills = materialize(
        max_row_per_key(get_unreversed_claim_rows(claims), "claim_id", "fill_date_utc")
        .filter(not_null("member_sk", "ndc", "fill_date_utc"))
        .select(
            "claim_id",
            "member_sk",
            "plan_sk",
            "ndc",
            utc_date("fill_date_utc").alias("fill_date"),
        )
        .join(plans.select("plan_sk", "plan_id"), "plan_sk", "left")
        .transform(
            skew_join,
            get_current_drugs(drugs, "drug_class", "is_generic"),
            "ndc",
            "left",
        ),
        "fills",
    )
    coverage_keys = ["plan_id", "ndc"]
    case_keys = ["member_sk", "plan_sk", "ndc"]
    periods = split_overlapping_ranges(
        get_active_rules(rules).filter("rule_type = 'STEP_THERAPY'"),
        coverage_keys,
        applies=F.lit(True),
    )
    approvals = prior_auths.filter("decision_status = 'APPROVED'").groupBy(case_keys)
    first_approvals = approvals.agg(
        utc_date(F.min("decision_timestamp_utc")).alias("approved")
    )
    other_generics = F.filter(
        "generic_days",
        lambda day: (day.least != F.col("ndc")) | (day.greatest != F.col("ndc")),
    )
    compliance_status = (
        F.when(not_null("last_step_date"), "step_met")
        .when(F.col("approved") <= F.col("fill_date"), "approved")
        .when(F.datediff("fill_date", "previous_date") <= LOOK_BACK_DAYS, "continuing")
        .otherwise("unmet")
    )
    return (
        skew_join(
            fills,
            periods,
            coverage_keys,
            "semi",
            F.col("fill_date").between(F.col("valid_from"), F.col("valid_to")),
        )
        .transform(
            skew_join,
            _get_recent_generic_fills(fills),
            ["member_sk", "drug_class", "fill_date"],
            "left",
        )
        .withColumn("last_step_date", F.array_max(other_generics)["fill_date"])
        .transform(
            skew_join,
            _get_previous_fill_dates(fills),
            ["member_sk", "ndc", "fill_date"],
            "left",
        )
        .transform(skew_join, first_approvals, case_keys, "left")
        .select(
            "claim_id",
            "member_sk",
            *coverage_keys,
            "fill_date",
            "last_step_date",
            compliance_status.alias("verdict")
        )
    )


def _get_recent_generic_fills(fills: DataFrame) -> DataFrame:
    """Collect prior generic fill dates within the lookback period, per member, drug class and fill date.

    Each day's minimum and maximum NDC are enough to tell whether any generic differs from a given NDC.
    """
    generic_ndc = F.when(is_set("is_generic"), F.col("ndc"))
    daily_fills = fills.groupBy("member_sk", "drug_class", "fill_date")
    daily_fills = daily_fills.agg(
        F.min(generic_ndc).alias("least"), F.max(generic_ndc).alias("greatest")
    )
    fill_window = Window.partitionBy("member_sk", "drug_class").orderBy(
        F.unix_date("fill_date")
    )
    generic_days = F.collect_list(
        F.when(not_null("least"), F.struct("fill_date", "least", "greatest"))
    )
    return daily_fills.withColumn(
        "generic_days", generic_days.over(fill_window.rangeBetween(-LOOK_BACK_DAYS, -1))
    )


def _get_previous_fill_dates(fills: DataFrame) -> DataFrame:
    previous_date = F.lag("fill_date").over(
        Window.partitionBy("member_sk", "ndc").orderBy("fill_date")
    )
    return (
        fills.select("member_sk", "ndc", "fill_date")
        .distinct()
        .withColumn("previous_date", previous_date)
    )


def step_therapy_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paid step-therapy fill followed a same-class generic or an approved exception."""
    return check_step_therapy(
        *read_feeds(spark, data_dir, CLAIMS, RULES, PRIOR_AUTHS, PLANS, DRUGS)
    )
