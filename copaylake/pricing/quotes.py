"""Quoted prices by drug, plan type and month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_month
from copaylake.gold.tallies import (
    merge_partial_aggs,
    mean_price_from_partials,
    partial_quote_aggs,
)
from copaylake.operators.joins import skew_join
from copaylake.silver.entities import get_current_plans
from copaylake.sources.schemas import PLANS, QUOTES
from copaylake.sources.stores import read_feed, read_feeds


def compare_plan_types(quotes: DataFrame) -> DataFrame:
    """Compare DoD and Commercial prices for each drug and quantity quoted under both plan types."""
    plan_type = F.col("patient_plan_type")
    plan_types = {"dod": "DoD", "commercial": "Commercial"}
    prices = {
        prefix: F.when(plan_type == name, F.col("price_quote"))
        for prefix, name in plan_types.items()
    }
    return (
        _get_valid_quotes(quotes.filter(plan_type.isin(*plan_types.values())))
        .groupBy("drug_ndc", "requested_quantity")
        .agg(
            *(
                F.count(price).alias(f"{prefix}_cnt")
                for prefix, price in prices.items()
            ),
            *(
                money.mean(price).alias(f"{prefix}_avg_price")
                for prefix, price in prices.items()
            ),
        )
        .filter("dod_cnt > 0 AND commercial_cnt > 0")
        .withColumn(
            "price_ratio", F.try_divide("dod_avg_price", "commercial_avg_price")
        )
    )


def compute_unit_price_trend(quotes: DataFrame) -> DataFrame:
    """Compute each drug's monthly unit price, ratio to the prior calendar month and rolling three-month price."""
    monthly_totals = (
        _get_valid_quotes(quotes.filter(not_null("response_timestamp_utc")))
        .groupBy("drug_ndc", utc_month("response_timestamp_utc").alias("month_start"))
        .agg(
            F.count("*").alias("quote_cnt"),
            money.sum_cents("price_quote").alias("cents"),
            F.sum("requested_quantity").alias("units"),
        )
        .withColumn("month_no", F.year("month_start") * 12 + F.month("month_start"))
    )

    def compute_unit_price(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("drug_ndc")
            .orderBy("month_no")
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("cents").over(window) / (F.sum("units").over(window) * 100.0)

    return monthly_totals.select(
        "drug_ndc",
        "month_start",
        "quote_cnt",
        compute_unit_price(0, 0).alias("unit_price"),
        F.try_divide(compute_unit_price(0, 0), compute_unit_price(-1, -1)).alias(
            "prior_month_ratio"
        ),
        compute_unit_price(-2, 0).alias("unit_price_3m"),
    )


def build_cost_cube(quotes: DataFrame, plans: DataFrame) -> DataFrame:
    """Aggregate distinct quotes by plan type, metal tier and pharmacy type, with all subtotals.

    ``subtotal_level`` is the grouping ID, a bitmask of the rolled-up dimensions (4, 2 and 1
    respectively). It distinguishes subtotal nulls from nulls in the data.

    The cube expands its input eightfold, so transactions that fall in a single cell are
    pre-aggregated: each counts exactly once in every subtotal containing that cell. Only the few
    that span multiple cells keep their ID for a distinct count.
    """
    dimensions = ["patient_plan_type", "metal_tier", "pharmacy_type"]
    spans_cells = F.count("*").over(Window.partitionBy("transaction_id")) > 1
    cube = (
        skew_join(
            quotes.distinct(), get_current_plans(plans, "metal_tier"), "plan_id", "left"
        )
        .groupBy(*dimensions, "transaction_id")
        .agg(*partial_quote_aggs())
        .withColumn("spanning_id", F.when(spans_cells, F.col("transaction_id")))
        .groupBy(*dimensions, "spanning_id")
        .agg(
            *merge_partial_aggs(),
            (F.count("transaction_id") - F.count("spanning_id")).alias("local_txn_cnt"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("subtotal_level"),
            (F.sum("local_txn_cnt") + F.count_distinct("spanning_id")).alias("txn_cnt"),
            *merge_partial_aggs(),
        )
    )
    return cube.select(
        "subtotal_level",
        *dimensions,
        "quote_cnt",
        "high_cost_cnt",
        "txn_cnt",
        mean_price_from_partials(),
    )


def estimate_price_ranges(
    quotes: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the exact min and max and approximate p10, p50 and p90 prices per drug and plan type.

    Each estimate is an observed price whose rank is off by at most ``relative_error`` times the group
    size. Estimates use a mergeable sketch, so a hot key shuffles no more data than any other.
    """
    quantiles = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9}
    estimates = F.percentile_approx(
        "price_quote", list(quantiles.values()), round(1 / relative_error)
    )
    return (
        quotes.filter(not_null("drug_ndc", "price_quote"))
        .groupBy("drug_ndc", "patient_plan_type")
        .agg(
            F.count("*").alias("quote_cnt"),
            F.min("price_quote").alias("min_price"),
            F.max("price_quote").alias("max_price"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _get_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return distinct quotes with a non-null NDC, a positive quantity and a non-negative price."""
    return quotes.filter(
        "drug_ndc IS NOT NULL AND requested_quantity > 0 AND price_quote >= 0"
    ).distinct()


def dod_vs_commercial_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average DoD and Commercial prices for the same drug and quantity."""
    return compare_plan_types(read_feed(spark, data_dir, QUOTES))


def monthly_drug_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend in each drug's quoted unit price."""
    return compute_unit_price_trend(read_feed(spark, data_dir, QUOTES))


def quote_cost_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard cube of quoted costs that can be filtered on any of its three dimensions."""
    return build_cost_cube(*read_feeds(spark, data_dir, QUOTES, PLANS))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and approximate percentiles of quoted prices per drug and plan type."""
    return estimate_price_ranges(read_feed(spark, data_dir, QUOTES))
