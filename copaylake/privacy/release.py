"""Publish member out-of-pocket price statistics with small-cell suppression."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.claims.adherence import MAX_DAYS_SUPPLY
from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date
from copaylake.operators.joins import null_safe_join, skew_join
from copaylake.operators.percentiles import (
    build_percentile_histogram,
    interpolated_percentile,
)
from copaylake.privacy.anonymity import MIN_GROUP_SIZE
from copaylake.privacy.identity import resolve_identities
from copaylake.silver.entities import standing_claims
from copaylake.sources.schemas import CLAIMS, MEMBERS, PHARMACIES, PLANS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import FolderStore, read_feeds

_CELL_KEYS = ["ndc", "fill_year", "plan_type", "pharmacy_type"]
_METRIC_COLS = ["claim_cnt", "person_cnt", "median_price", "p90_price"]
_PRICE_BIN_WIDTH = 10.0


def aggregate_price_cells(
    claims: DataFrame,
    members: DataFrame,
    plans: DataFrame,
    pharmacies: DataFrame,
    min_persons: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute exact percentiles of 30-day out-of-pocket cost per drug, year, plan type and pharmacy type.

    A cell with fewer than ``min_persons`` distinct people, regardless of their enrollment count, is
    flagged as ``suppressed`` and its metrics are set to null.
    """
    claim_prices = materialize(
        standing_claims(claims)
        .filter(not_null("ndc", "fill_date_utc") & (F.col("member_oop_amount") >= 0))
        .filter(F.col("days_supply").between(1, MAX_DAYS_SUPPLY))
        .transform(skew_join, resolve_identities(members), "member_sk")
        .join(plans.select("plan_sk", "plan_type"), "plan_sk", "left")
        .join(pharmacies.select("pharmacy_sk", "pharmacy_type"), "pharmacy_sk", "left")
        .withColumn("fill_year", F.year(utc_date("fill_date_utc")))
        .select(
            *_CELL_KEYS,
            "person_sk",
            (F.col("member_oop_amount") * 30 / F.col("days_supply")).alias("price")
        ),
        "prices",
    )
    counts = claim_prices.groupBy(_CELL_KEYS).agg(
        F.count("*").alias("claim_cnt"),
        F.count_distinct("person_sk").alias("person_cnt"),
    )
    histogram = build_percentile_histogram(
        claim_prices, _CELL_KEYS, "price", _PRICE_BIN_WIDTH
    )
    percentiles = histogram.groupBy(_CELL_KEYS).agg(
        interpolated_percentile("price", Fraction(1, 2)).alias("median_price"),
        interpolated_percentile("price", Fraction(9, 10)).alias("p90_price"),
    )
    is_suppressed = F.col("person_cnt") < min_persons
    masked_metrics = (
        F.when(~is_suppressed, F.col(name)).alias(name) for name in _METRIC_COLS
    )
    return null_safe_join(counts, percentiles, _CELL_KEYS).select(
        *_CELL_KEYS, is_suppressed.alias("suppressed"), *masked_metrics
    )


def public_price_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_persons: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Overwrite the release with one JSON document per drug (cells only, no totals) and return the cells."""
    cells = aggregate_price_cells(
        *read_feeds(spark, data_dir, CLAIMS, MEMBERS, PLANS, PHARMACIES), min_persons
    )
    documents = cells.groupBy("ndc").agg(
        F.sort_array(F.collect_list(F.struct(*cells.columns[1:]))).alias("cells")
    )
    path = FolderStore.at(spark, output_dir).address("public_price_release")
    documents.write.json(path, mode="overwrite")
    return spark.read.json(path, documents.schema).select("ndc", F.inline("cells"))
