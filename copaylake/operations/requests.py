"""Request metrics: member eligibility, conversion funnel and approximate distinct counts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import not_null
from copaylake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    utc_month,
)
from copaylake.operators.joins import skew_join
from copaylake.operators.percentiles import (
    build_percentile_histogram,
    interpolated_percentile,
)
from copaylake.operators.rows import stack
from copaylake.silver.entities import enrolment_dates, get_live_requests, request_time
from copaylake.sources.schemas import (
    ALTERNATIVES,
    MEMBERS,
    PLANS,
    PRIOR_AUTHS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.stores import publish, read_feed, read_feeds

# Maps each output column to the source column whose distinct count it estimates.
_DISTINCT_COUNT_COLS = {
    "approx_txn_cnt": "transaction_id",
    "approx_member_cnt": "member_sk",
    "approx_prescriber_cnt": "prescriber_sk",
}
# 2**14 buckets give a standard error of 0.8% at 16 kB per sketch.
_SKETCH_BITS = 14


def check_eligibility(
    requests: DataFrame, members: DataFrame, plans: DataFrame
) -> DataFrame:
    """Label each request with the first coverage check it fails as of the request date, or ``eligible``."""
    start, end = enrolment_dates()
    enrolments = members.select(
        "member_sk",
        F.col("plan_id").alias("member_plan"),
        start.alias("start"),
        end.alias("end"),
    )
    eligibility_status = (
        F.when(F.col("member_sk").isNull(), "no_member")
        .when(F.col("start").isNull(), "unknown_member")
        .when(F.col("request_date").isNull(), "no_time")
        .when(
            ~F.col("request_date").between(F.col("start"), F.col("end")), "not_enrolled"
        )
        .when(F.col("plan_id") == F.col("member_plan"), "eligible")
        .otherwise("other_plan")
    )
    dated_requests = requests.select(
        "transaction_id",
        "member_sk",
        "plan_sk",
        utc_date(request_time(requests)).alias("request_date"),
    )
    return (
        dated_requests.join(enrolments, "member_sk", "left")
        .join(plans.select("plan_sk", "plan_id"), "plan_sk", "left")
        .select(*dated_requests.columns, eligibility_status.alias("verdict"))
    )


def build_funnel(
    requests: DataFrame,
    quotes: DataFrame,
    alternatives: DataFrame,
    prior_auths: DataFrame,
) -> DataFrame:
    """Count live transactions per channel at each stage: quote, alternatives, prior authorisation and approval.

    Latency percentiles (first request to first quote) are exact and exclude negative values.
    """
    first_requests = (
        get_live_requests(requests)
        .groupBy("channel", "transaction_id")
        .agg(F.min(request_time(requests)).alias("asked"))
    )
    stage_reached = F.lit(True)
    is_approved = F.col("decision_status") == "APPROVED"
    stage_events = stack(
        [
            quotes.select(
                "transaction_id",
                "response_timestamp_utc",
                stage_reached.alias("quoted_cnt"),
            ),
            alternatives.select("transaction_id", stage_reached.alias("offered_cnt")),
            prior_auths.select(
                "transaction_id",
                stage_reached.alias("pa_cnt"),
                is_approved.alias("approved_cnt"),
            ),
        ]
    )
    stages = ["quoted_cnt", "offered_cnt", "pa_cnt", "approved_cnt"]
    outcomes = stage_events.groupBy("transaction_id").agg(
        F.min("response_timestamp_utc").alias("answered"),
        *(F.bool_or(name).alias(name) for name in stages),
    )
    latency = micros_between("asked", "answered")
    joined = skew_join(first_requests, outcomes, "transaction_id", "left").withColumn(
        "wait", F.when(latency >= 0, latency)
    )
    count_conditions = {
        "txn_cnt": stage_reached,
        **{name: F.col(name) for name in stages},
    }
    histogram = build_percentile_histogram(
        joined, ["channel"], "wait", MICROS_PER_SECOND, **count_conditions
    )
    return histogram.groupBy("channel").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        (interpolated_percentile("wait", Fraction(1, 2)) / MICROS_PER_SECOND).alias(
            "median_wait_s"
        ),
        (interpolated_percentile("wait", Fraction(19, 20)) / MICROS_PER_SECOND).alias(
            "p95_wait_s"
        ),
    )


def build_monthly_sketches(requests: DataFrame) -> DataFrame:
    """Build monthly request counts and HyperLogLog sketches of transactions, members and prescribers per channel."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    sketches = [
        build_sketch(column).alias(f"{column}_sketch")
        for column in _DISTINCT_COUNT_COLS.values()
    ]
    by_month = requests.groupBy(
        "channel", utc_month(request_time(requests)).alias("month_start")
    )
    return by_month.agg(F.count("*").alias("request_cnt"), *sketches).filter(
        not_null("month_start")
    )


def estimate_distinct_counts(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge sketches to estimate distinct transactions, members and prescribers per channel and ``period``.

    ``period`` is any expression over ``month_start``. A value that appears in several months of a
    period is counted once.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{column}_sketch")).alias(name)
        for name, column in _DISTINCT_COUNT_COLS.items()
    ]
    by_period = sketches.groupBy("channel", period.alias("period"))
    return by_period.agg(F.sum("request_cnt").alias("request_cnt"), *estimates)


def request_eligibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request was made for an enrolled member on that member's plan."""
    return check_eligibility(*read_feeds(spark, data_dir, REQUESTS, MEMBERS, PLANS))


def request_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel stage counts and quote latency for live requests per channel."""
    return build_funnel(
        *read_feeds(spark, data_dir, REQUESTS, QUOTES, ALTERNATIVES, PRIOR_AUTHS)
    )


def approx_request_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly sketches and estimate each channel's distinct counts per month and overall (``ALL``)."""
    sketches = build_monthly_sketches(read_feed(spark, data_dir, REQUESTS))
    published = publish("request_reach_monthly", sketches, output_dir)
    periods = F.array(
        F.substring(F.col("month_start").cast("string"), 1, len("yyyy-MM")),
        F.lit("ALL"),
    )
    return estimate_distinct_counts(
        published.withColumn("label", F.explode(periods)), F.col("label")
    )
