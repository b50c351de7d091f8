"""Prior authorisation metrics: requirement rate, turnaround time and backlog."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.functions.flags import is_set, not_null
from copaylake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    utc_date,
)
from copaylake.operators.joins import skew_join
from copaylake.operators.percentiles import (
    build_percentile_histogram,
    interpolated_percentile,
)
from copaylake.silver.entities import case_states, get_current_drugs
from copaylake.sources.schemas import DRUGS, PRIOR_AUTHS, QUOTES
from copaylake.sources.stores import read_feed, read_feeds


def compute_prior_auth_rate_by_drug_class(
    quotes: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Compute the share of distinct transactions requiring prior authorisation, per plan type and drug class."""
    group_cols = ["patient_plan_type", "drug_class"]
    drug_classes = get_current_drugs(drugs, "drug_class").withColumnRenamed(
        "ndc", "drug_ndc"
    )
    return (
        skew_join(quotes, drug_classes, "drug_ndc", "left")
        .groupBy(*group_cols, "transaction_id")
        .agg(F.bool_or(is_set("prior_auth_required")).alias("needed"))
        .groupBy(group_cols)
        .agg(
            F.count("transaction_id").alias("txn_cnt"),
            F.count(F.when(F.col("needed"), F.col("transaction_id"))).alias(
                "pa_txn_cnt"
            ),
        )
        .withColumn("pa_rate", F.try_divide("pa_txn_cnt", "txn_cnt"))
    )


def compute_turnaround(prior_auths: DataFrame) -> DataFrame:
    """Compute case counts by status and the exact median and p90 turnaround hours per request channel.

    Turnaround is measured from the request to the latest decision; the sender's own estimate is
    ignored. Decisions dated before their request are excluded from the percentiles.
    """
    elapsed_micros = micros_between("request_timestamp_utc", "decision_timestamp_utc")
    cases = case_states(prior_auths, appealed=F.bool_or(is_set("appeal_flag")))
    cases = cases.withColumn("micros", F.when(elapsed_micros >= 0, elapsed_micros))
    status = F.col("decision_status")
    count_conditions = {
        "case_cnt": F.lit(True),
        "approved_cnt": status == "APPROVED",
        "denied_cnt": status == "DENIED",
        "pending_cnt": status == "PENDING",
        "appealed_cnt": F.col("appealed"),
    }
    histogram = build_percentile_histogram(
        cases, ["request_channel"], "micros", MICROS_PER_MINUTE, **count_conditions
    )
    return histogram.groupBy("request_channel").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        (interpolated_percentile("micros", Fraction(1, 2)) / MICROS_PER_HOUR).alias(
            "median_hours"
        ),
        (interpolated_percentile("micros", Fraction(9, 10)) / MICROS_PER_HOUR).alias(
            "p90_hours"
        ),
    )


def compute_daily_backlog(prior_auths: DataFrame) -> DataFrame:
    """Count the cases opened, first decided and still open on each calendar day.

    A decision dated before its request closes the case on the day it opened. The running total uses
    an unpartitioned window, which is safe because its input has at most one row per day.
    """
    cases = prior_auths.groupBy("pa_request_id").agg(
        utc_date(F.min("request_timestamp_utc")).alias("opened"),
        utc_date(F.min("decision_timestamp_utc")).alias("decided"),
    )
    closed_date = F.when(F.col("decided").isNotNull(), F.greatest("opened", "decided"))
    daily_counts = (
        cases.filter(not_null("opened"))
        .select(F.posexplode(F.array("opened", closed_date)).alias("closes", "day"))
        .dropna()
        .groupBy("day")
        .agg(
            F.sum(1 - F.col("closes")).alias("opened_cnt"),
            F.sum("closes").alias("closed_cnt"),
        )
    )
    day_window = Window.orderBy("day")
    calendar = (
        daily_counts.withColumn(
            "open_cnt",
            F.sum(F.col("opened_cnt") - F.col("closed_cnt")).over(day_window),
        )
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day"),
        )
        .withColumn("backlog_date", F.explode(F.sequence("day", "quiet_until")))
    )
    has_activity = (F.col("backlog_date") == F.col("day")).cast("int")
    activity_cols = [
        (F.col(name) * has_activity).alias(name)
        for name in ("opened_cnt", "closed_cnt")
    ]
    return calendar.select("backlog_date", *activity_cols, "open_cnt")


def prior_auth_rate_by_drug_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prior authorisation rate per plan type and drug class."""
    return compute_prior_auth_rate_by_drug_class(
        *read_feeds(spark, data_dir, QUOTES, DRUGS)
    )


def pa_turnaround_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report case outcomes, appeals and turnaround times per request channel."""
    return compute_turnaround(read_feed(spark, data_dir, PRIOR_AUTHS))


def pa_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of cases awaiting a first decision at the end of each day."""
    return compute_daily_backlog(read_feed(spark, data_dir, PRIOR_AUTHS))
