"""Denormalized overview with one row per transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import not_null
from copaylake.operators.rows import repartition_and_deduplicate, stack
from copaylake.silver.entities import request_time
from copaylake.sources.schemas import (
    ALTERNATIVES,
    AUDIT_EVENTS,
    PRIOR_AUTHS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.stores import read_feeds


def build_transaction_overview(
    requests: DataFrame,
    quotes: DataFrame,
    alternatives: DataFrame,
    prior_auths: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return the earliest timestamps, lowest prices and counts for each transaction in any of the five feeds.

    Deduplicating by row id spreads a hot transaction across all tasks. A single aggregation then
    replaces four full outer joins. Its partial aggregation runs in those same tasks, where nearly
    every row belongs to a different transaction, so the partition count must scale with the feeds.
    """
    key = "transaction_id"
    unioned = stack(
        [
            requests.select(
                key,
                F.lit(True).alias("is_request"),
                request_time(requests).alias("request_ts"),
            ),
            quotes.select(
                key,
                F.lit(True).alias("is_quote"),
                "response_timestamp_utc",
                "price_quote",
            ),
            repartition_and_deduplicate(
                alternatives.select(key, "alt_row_id", "alt_price_quote")
            ),
            repartition_and_deduplicate(prior_auths.select(key, "pa_request_id")),
            repartition_and_deduplicate(
                events.select(
                    key,
                    "audit_event_id",
                    (F.col("success_flag") == "N").alias("failed"),
                )
            ),
        ]
    )
    return (
        unioned.filter(not_null(key))
        .groupBy(key)
        .agg(
            (F.count("is_request") > 0).alias("has_request"),
            (F.count("is_quote") > 0).alias("has_quote"),
            F.min("request_ts").alias("request_ts"),
            F.min("response_timestamp_utc").alias("response_ts"),
            F.min("price_quote").alias("lowest_price"),
            F.min("alt_price_quote").alias("lowest_alt_price"),
            F.count("alt_row_id").alias("alt_cnt"),
            F.count("pa_request_id").alias("pa_cnt"),
            F.count("audit_event_id").alias("event_cnt"),
            F.count_if("failed").alias("failed_event_cnt"),
        )
    )


def transaction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction's request, quotes, alternatives, authorisations and audit events in one row."""
    return build_transaction_overview(
        *read_feeds(
            spark, data_dir, REQUESTS, QUOTES, ALTERNATIVES, PRIOR_AUTHS, AUDIT_EVENTS
        )
    )
