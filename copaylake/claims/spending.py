"""Member and plan spend metrics, computed from paid, unreversed claims only."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date, utc_month
from copaylake.operators.joins import null_safe_join, skew_join
from copaylake.silver.entities import enrolment_dates, standing_claims
from copaylake.sources.schemas import CLAIMS, MEMBERS, PHARMACIES, PLANS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feeds


def spend_by_plan_and_segment(
    claims: DataFrame, members: DataFrame, plans: DataFrame
) -> DataFrame:
    """Aggregate claims, members and spend by billed plan and member segment, grouping unknowns under null."""
    return (
        standing_claims(claims)
        .join(plans.select("plan_sk", "plan_id"), "plan_sk", "left")
        .transform(
            skew_join, members.select("member_sk", "segment"), "member_sk", "left"
        )
        .groupBy("plan_id", "segment")
        .agg(
            F.count("*").alias("claim_cnt"),
            F.count_distinct("member_sk").alias("member_cnt"),
            money.sum_amounts("member_oop_amount").alias("oop_total"),
            money.sum_amounts("paid_amount").alias("paid_total"),
            money.mean("member_oop_amount").alias("avg_oop"),
        )
    )


def out_of_pocket_to_date(claims: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute daily and year-to-date out-of-pocket spend per member and plan, and flag which limits are met.

    Claims are pre-aggregated by day, so each window partition has at most 366 rows.
    """
    daily_totals = (
        standing_claims(claims)
        .filter(not_null("member_sk", "plan_sk", "fill_date_utc"))
        .groupBy("member_sk", "plan_sk", utc_date("fill_date_utc").alias("fill_date"))
        .agg(money.sum_cents("member_oop_amount").alias("cents"))
    )
    ytd_window = Window.partitionBy(
        "member_sk", "plan_sk", F.year("fill_date")
    ).orderBy("fill_date")
    return (
        daily_totals.withColumn(
            "ytd_oop", money.from_cents(F.sum("cents").over(ytd_window))
        )
        .join(plans, "plan_sk", "left")
        .select(
            "member_sk",
            "plan_sk",
            "fill_date",
            money.from_cents("cents").alias("day_oop"),
            "ytd_oop",
            (F.col("ytd_oop") >= F.col("deductible_individual")).alias(
                "deductible_met"
            ),
            (F.col("ytd_oop") >= F.col("oop_max_individual")).alias("oop_max_met"),
        )
    )


def monthly_spend_per_member(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Compute spend per member per month (PMPM) by segment, for each month with at least one fill.

    Enrolled members without claims are included; claims outside a member's enrolment are excluded.
    Members are pre-aggregated by enrolment period, so only the periods are exploded into months.
    """
    start, end = enrolment_dates()
    enrolments = members.filter(start <= end).select(
        "member_sk",
        "segment",
        F.trunc(start, "month").alias("first"),
        F.trunc(end, "month").alias("last"),
    )
    fills = standing_claims(claims).withColumn(
        "month_start", utc_month("fill_date_utc")
    )
    spend = materialize(
        fills.filter(not_null("month_start"))
        .join(enrolments, "member_sk", "left")
        .groupBy(
            "month_start",
            "segment",
            F.expr("month_start BETWEEN first AND last").alias("enrolled"),
        )
        .agg(
            F.count("*").alias("claim_cnt"),
            money.sum_amounts("paid_amount").alias("paid"),
            money.sum_amounts("member_oop_amount").alias("oop"),
        ),
        "monthly-spend",
    )
    months_enrolled = F.filter(
        "months", lambda month: month.between(F.col("first"), F.col("last"))
    )
    member_counts = (
        enrolments.groupBy("segment", "first", "last")
        .count()
        .withColumn("months", spend.agg(F.collect_set("month_start")).scalar())
        .withColumn("month_start", F.explode(months_enrolled))
        .groupBy("month_start", "segment")
        .agg(F.sum("count").alias("member_cnt"))
    )
    monthly_totals = null_safe_join(
        member_counts, spend.filter("enrolled"), ["month_start", "segment"], "left"
    ).fillna(0)
    return monthly_totals.select(
        *member_counts.columns,
        "claim_cnt",
        (F.col("paid") / F.col("member_cnt")).alias("paid_per_member"),
        (F.col("oop") / F.col("member_cnt")).alias("oop_per_member"),
    )


def pharmacy_index(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Compute each pharmacy's price index: actual claim cost divided by expected cost at overall unit prices."""
    sales = (
        standing_claims(claims)
        .filter(not_null("pharmacy_sk", "ndc", "paid_amount", "member_oop_amount"))
        .filter("quantity > 0")
        .groupBy("pharmacy_sk", "ndc")
        .agg(
            F.count("*").alias("claim_cnt"),
            F.sum("quantity").alias("units"),
            (
                money.sum_cents("paid_amount") + money.sum_cents("member_oop_amount")
            ).alias("cents"),
        )
    )
    sales = materialize(sales, "sales")
    unit_costs = sales.groupBy("ndc").agg(
        (F.sum("cents") / F.sum("units")).alias("unit_cents")
    )
    costs = (
        skew_join(sales, unit_costs, "ndc")
        .groupBy("pharmacy_sk")
        .agg(
            F.sum("claim_cnt").alias("claim_cnt"),
            (F.sum("cents") / 100).alias("actual_cost"),
            (F.sum(F.col("units") * F.col("unit_cents")) / 100).alias("expected_cost"),
        )
    )
    return costs.join(pharmacies, "pharmacy_sk", "left").select(
        "pharmacy_sk",
        "pharmacy_type",
        "preferred_network_flag",
        *costs.columns[1:],
        F.try_divide("actual_cost", "expected_cost").alias("price_index"),
    )


def member_oop_by_plan_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report members' actual out-of-pocket spend by plan and segment."""
    return spend_by_plan_and_segment(
        *read_feeds(spark, data_dir, CLAIMS, MEMBERS, PLANS)
    )


def member_oop_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each member's running out-of-pocket total against the plan's deductible and maximum."""
    return out_of_pocket_to_date(*read_feeds(spark, data_dir, CLAIMS, PLANS))


def spend_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plan and member spend per member per month (PMPM), the standard actuarial cost metric."""
    return monthly_spend_per_member(*read_feeds(spark, data_dir, CLAIMS, MEMBERS))


def pharmacy_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pharmacy's costs relative to the overall average for the same drugs."""
    return pharmacy_index(*read_feeds(spark, data_dir, CLAIMS, PHARMACIES))
