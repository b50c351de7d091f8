"""Medication adherence metrics and early refill detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date
from copaylake.operators.joins import skew_join
from copaylake.silver.entities import get_current_drugs, standing_claims
from copaylake.sources.schemas import CLAIMS, DRUGS
from copaylake.sources.stores import read_feed, read_feeds

# Larger days_supply values are placeholders, such as 999.
MAX_DAYS_SUPPLY = 365
# Plans commonly pay for a refill once this fraction of the previous supply has been used.
REFILL_THRESHOLD = 0.75


def compute_days_covered(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Compute covered days, the longest gap and the proportion of days covered per member and drug class.

    Grouping by class avoids counting a drug switch as a gap. Overlapping days count once and aren't
    carried forward. Fills are pre-aggregated by day to bound the size of each window partition.
    """
    group_keys = ["member_sk", "drug_class"]
    supply_periods = (
        skew_join(
            _get_valid_fills(claims), get_current_drugs(drugs, "drug_class"), "ndc"
        )
        .filter(not_null("drug_class"))
        .groupBy(*group_keys, utc_date("fill_date_utc").alias("first_day"))
        .agg(F.count("*").alias("fill_cnt"), F.max("days_supply").alias("days"))
        .withColumn("last_day", F.date_add("first_day", F.col("days") - 1))
    )
    preceding_window = (
        Window.partitionBy(group_keys)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.greatest(
        F.datediff("first_day", F.max("last_day").over(preceding_window)) - 1, F.lit(0)
    )
    span_days = F.datediff(F.max("last_day"), F.min("first_day")) + 1
    covered_days = span_days - F.sum("gap")
    return (
        supply_periods.withColumn("gap", gap_days.cast("bigint"))
        .groupBy(group_keys)
        .agg(
            F.sum("fill_cnt").alias("fill_cnt"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            covered_days.alias("covered_days"),
            F.max("gap").alias("longest_gap_days"),
            (covered_days / span_days).alias("covered_share"),
        )
    )


def find_early_refills(
    claims: DataFrame, min_used_fraction: float = REFILL_THRESHOLD
) -> DataFrame:
    """Find refills made before the member had used ``min_used_fraction`` of the previous supply.

    ``days_left`` is the remainder of that supply. Same-day fills of a drug are summed into one row.
    """
    fill_window = Window.partitionBy("member_sk", "ndc").orderBy("fill_date")
    days_used = F.datediff("fill_date", "previous_fill_date")
    previous_supply = F.col("previous_days_supply")
    return (
        _get_valid_fills(claims)
        .groupBy("member_sk", "ndc", utc_date("fill_date_utc").alias("fill_date"))
        .agg(
            F.sum("days_supply").alias("days_supply"),
            money.sum_amounts("paid_amount").alias("paid"),
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(fill_window)
                for name in ("fill_date", "days_supply")
            }
        )
        .filter(days_used < previous_supply * min_used_fraction)
        .withColumns(
            {"days_left": previous_supply - days_used, "paid_amount": F.col("paid")}
        )
        .drop("days_supply", "paid")
    )


def _get_valid_fills(claims: DataFrame) -> DataFrame:
    """Return paid, unreversed claims with a member, an NDC, a fill date and a valid days supply."""
    complete_claims = standing_claims(claims).filter(
        not_null("member_sk", "ndc", "fill_date_utc")
    )
    return complete_claims.filter(F.col("days_supply").between(1, MAX_DAYS_SUPPLY))


def medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report medication adherence per member and drug class."""
    return compute_days_covered(*read_feeds(spark, data_dir, CLAIMS, DRUGS))


def early_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid early refills, which may indicate waste, stockpiling or diversion."""
    return find_early_refills(read_feed(spark, data_dir, CLAIMS))
