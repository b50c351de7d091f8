"""Drivers of quarter-over-quarter changes in drug spend."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.claims.adherence import MAX_DAYS_SUPPLY
from copaylake.functions import money
from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date
from copaylake.silver.entities import standing_claims
from copaylake.sources.schemas import CLAIMS, PLANS
from copaylake.sources.stores import read_feeds


def spend_drivers(claims: DataFrame, plans: DataFrame) -> DataFrame:
    """Decompose each plan type's quarter-over-quarter cost ratio into the product of utilisation, price and mix.

    Utilisation is measured in days supply. Price is a Paasche index over drugs present in both quarters,
    weighted by current-quarter days supply. Mix is the residual. An index with no baseline is null.
    Claims are pre-aggregated by quarter to bound the size of each window partition.
    """
    cost = money.to_cents("paid_amount") + money.to_cents("member_oop_amount")
    cents = F.col("cents")
    supply_days = F.col("supply_days")
    cost_at_previous_price = (
        supply_days
        * _previous_quarter_value(cents, "ndc")
        / _previous_quarter_value(supply_days, "ndc")
    )
    quarterly_totals = (
        standing_claims(claims)
        .filter(
            not_null("ndc", "fill_date_utc")
            & F.col("days_supply").between(1, MAX_DAYS_SUPPLY)
            & (cost > 0)
        )
        .join(plans.select("plan_sk", "plan_type"), "plan_sk", "left")
        .groupBy(
            "plan_type",
            "ndc",
            F.trunc(utc_date("fill_date_utc"), "quarter").alias("quarter_start"),
        )
        .agg(F.sum(cost).alias("cents"), F.sum("days_supply").alias("supply_days"))
        .withColumn("at_old_price", cost_at_previous_price)
        .groupBy("plan_type", "quarter_start")
        .agg(
            F.sum(cents).alias("cents"),
            F.sum(supply_days).alias("supply_days"),
            (
                F.sum(F.when(not_null("at_old_price"), cents)) / F.sum("at_old_price")
            ).alias("price_index"),
        )
    )
    quarterly_indices = quarterly_totals.select(
        "plan_type",
        "quarter_start",
        money.from_cents(cents).alias("total_cost"),
        supply_days,
        (cents / _previous_quarter_value(cents)).alias("cost_index"),
        (supply_days / _previous_quarter_value(supply_days)).alias("use_index"),
        "price_index",
    )
    return quarterly_indices.withColumn(
        "mix_index", F.col("cost_index") / (F.col("use_index") * F.col("price_index"))
    )


def _previous_quarter_value(metric: Column, *partition_keys: str) -> Column:
    quarter_window = Window.partitionBy("plan_type", *partition_keys).orderBy(
        "quarter_start"
    )
    is_adjacent = F.add_months(F.lag("quarter_start").over(quarter_window), 3) == F.col(
        "quarter_start"
    )
    return F.when(is_adjacent, F.lag(metric).over(quarter_window))


def drug_spend_trend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each quarter's change in spend to utilisation, price and drug mix."""
    return spend_drivers(*read_feeds(spark, data_dir, CLAIMS, PLANS))
