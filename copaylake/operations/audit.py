"""Audit trail analysis: completeness checks, transaction timelines, service levels and outage detection."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.functions.flags import null_as_false, not_null
from copaylake.functions.times import millis_between, time_bucket, utc_date
from copaylake.operators.percentiles import (
    build_percentile_histogram,
    nearest_rank_percentile,
)
from copaylake.operators.rows import stack
from copaylake.operators.running import find_split_points, add_running_totals
from copaylake.sources.schemas import AUDIT_EVENTS, QUOTES, REQUESTS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feed, read_feeds

_LATENCY_BIN_WIDTH_MS = 5000


def find_audit_trail_gaps(
    requests: DataFrame, quotes: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per failed audit trail check for each transaction that has a request or quote."""
    ts_col = "event_timestamp_utc"
    lifecycle_events = events.filter(F.col("event_type").isin("RECEIVED", "RESPONDED"))
    combined = stack(
        [
            requests.select("transaction_id", F.lit("request").alias("kind")),
            quotes.select("transaction_id", F.lit("quote").alias("kind")),
            lifecycle_events.select(
                "transaction_id", F.col("event_type").alias("kind"), ts_col
            ),
        ]
    )
    kinds = ("request", "quote", "RECEIVED", "RESPONDED")
    has = {kind: F.bool_or(F.col("kind") == kind) for kind in kinds}
    first_ts = {
        kind: F.min(F.when(F.col("kind") == kind, F.col(ts_col))) for kind in kinds
    }
    checks = {
        "receipt_not_logged": has["request"] & ~has["RECEIVED"],
        "response_not_logged": has["quote"] & ~has["RESPONDED"],
        "response_without_quote": has["request"] & has["RESPONDED"] & ~has["quote"],
        "response_before_receipt": (has["request"] | has["quote"])
        & (first_ts["RESPONDED"] < first_ts["RECEIVED"]),
    }
    return (
        combined.filter(not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.array(
                *(F.when(condition, name) for name, condition in checks.items())
            ).alias("findings")
        )
        .select("transaction_id", F.explode("findings").alias("finding"))
        .filter(not_null("finding"))
    )


def build_event_timeline(events: DataFrame) -> DataFrame:
    """Return each distinct event with its step number, previous event and running failure count per transaction.

    A monitor logs all its probes under one transaction ID, so skewed transactions are split into ranges.
    """
    ts_col = "event_timestamp_utc"
    order_cols = [ts_col, "audit_event_id"]
    failure_flag = (
        null_as_false(F.col("success_flag") == "N").cast("int").alias("failed")
    )
    valid_events = events.filter(not_null("transaction_id", ts_col)).select(
        "transaction_id", *order_cols, "event_type", failure_flag
    )
    steps = materialize(valid_events.distinct(), "steps").withColumn("step", F.lit(1))
    split_points = find_split_points(steps, "transaction_id", order_cols)
    with_totals = add_running_totals(
        steps,
        "transaction_id",
        order_cols,
        split_points,
        sums=["step", "failed"],
        previous=F.struct(ts_col, "event_type"),
    )
    return with_totals.select(
        "audit_event_id",
        "transaction_id",
        "event_type",
        (F.col("step_before") + 1).alias("step_no"),
        F.col("previous.event_type").alias("previous_event_type"),
        millis_between(f"previous.{ts_col}", ts_col).alias("gap_ms"),
        (F.col("failed_before") + F.col("failed")).alias("failures_so_far"),
    )


def compute_service_levels(events: DataFrame) -> DataFrame:
    """Compute distinct event and retry counts, success rate and exact latency percentiles per day and source system.

    A negative latency means it was not measured and is treated as null.
    """
    group_cols = ["event_date", "source_system"]
    distinct_events = events.select(
        "audit_event_id",
        utc_date("event_timestamp_utc").alias("event_date"),
        "source_system",
        F.when(F.col("latency_ms") >= 0, F.col("latency_ms")).alias("latency"),
        (F.col("retry_count") > 0).alias("retried"),
        "success_flag",
    ).distinct()
    histogram = build_percentile_histogram(
        distinct_events,
        group_cols,
        "latency",
        _LATENCY_BIN_WIDTH_MS,
        event_cnt=F.lit(True),
        retried_cnt=F.col("retried"),
        succeeded=F.col("success_flag") == "Y",
        ended=F.col("success_flag").isin("Y", "N"),
    )
    return histogram.groupBy(group_cols).agg(
        F.sum("event_cnt").alias("event_cnt"),
        F.sum("retried_cnt").alias("retried_cnt"),
        F.try_divide(F.sum("succeeded"), F.sum("ended")).alias("success_rate"),
        nearest_rank_percentile("latency", Fraction(1, 2)).alias("p50_latency_ms"),
        nearest_rank_percentile("latency", Fraction(19, 20)).alias("p95_latency_ms"),
    )


def detect_outages(
    events: DataFrame,
    slot_seconds: int = 600,
    max_gap_slots: int = 2,
    min_failure_rate: float = 0.25,
    min_failures: int = 3,
    min_llr: float = 14.0,
) -> DataFrame:
    """Detect periods in which a source system's transaction failure rate was far above its baseline.

    Each transaction is counted once, in the time slot of its first failure or otherwise its first event,
    so retries cannot trigger an outage. Slots that reach ``min_failure_rate`` are merged into candidate
    periods across gaps of up to ``max_gap_slots``. A candidate is an outage if it has at least
    ``min_failures`` failures and the log-likelihood ratio of its own failure rate against the baseline
    is at least ``min_llr`` (by default, a likelihood ratio of about a million). The baseline is capped
    at half of ``min_failure_rate``, so a system that fails continuously is still reported.

    ``outage_end`` is exclusive. Window partitions hold one row per slot, so the time range bounds their size.
    """
    ts_col = "event_timestamp_utc"
    slot = F.col("slot")
    failed = F.col("failed_txn_cnt")
    total = F.col("txn_cnt")
    transactions = (
        events.filter(not_null(ts_col))
        .groupBy(
            "source_system",
            "transaction_id",
            F.when(F.isnull("transaction_id"), F.col("audit_event_id")),
        )
        .agg(
            F.min(ts_col).alias("began"),
            F.min(F.when(F.col("success_flag") == "N", F.col(ts_col))).alias("failed"),
        )
    )
    slots = transactions.groupBy(
        "source_system",
        time_bucket(F.coalesce("failed", "began"), slot_seconds).alias("slot"),
    )
    slots = slots.agg(
        F.count("*").alias("txn_cnt"), F.count("failed").alias("failed_txn_cnt")
    )

    system_window = Window.partitionBy("source_system")
    bad_slot = F.when(failed / total >= min_failure_rate, slot)
    prev_bad_slot = F.max(bad_slot).over(
        system_window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    next_bad_slot = F.min(bad_slot).over(system_window.orderBy(F.desc("slot")))
    baseline_rate = F.least(
        F.sum(failed).over(system_window) / F.sum(total).over(system_window),
        F.lit(min_failure_rate / 2),
    )
    candidates = (
        slots.withColumns(
            {
                "usual": baseline_rate,
                "goes_on": null_as_false(
                    next_bad_slot - prev_bad_slot <= max_gap_slots + 1
                ),
            }
        )
        .filter(F.col("goes_on") | bad_slot.isNotNull())
        .withColumn(
            "first_slot",
            F.max(F.when(~F.col("goes_on"), slot)).over(system_window.orderBy("slot")),
        )
        .groupBy(
            "source_system",
            F.timestamp_seconds(F.col("first_slot") * slot_seconds).alias(
                "outage_start"
            ),
        )
        .agg(
            F.timestamp_seconds((F.max(slot) + 1) * slot_seconds).alias("outage_end"),
            F.sum(total).alias("txn_cnt"),
            F.sum(failed).alias("failed_txn_cnt"),
            (F.sum(failed) / F.sum(total)).alias("failure_rate"),
            F.max("usual").alias("usual_failure_rate"),
        )
    )
    expected = total * F.col("usual_failure_rate")
    llr = _log_likelihood_ratio_term(failed, expected) + _log_likelihood_ratio_term(
        total - failed, total - expected
    )
    return candidates.filter(
        (failed >= min_failures) & (failed > expected) & (llr >= min_llr)
    )


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    """Return ``observed * log(observed / expected)``, or 0 where that is undefined."""
    return F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0.0))


def audit_trail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests and quotes whose audit events are missing or out of order."""
    return find_audit_trail_gaps(
        *read_feeds(spark, data_dir, REQUESTS, QUOTES, AUDIT_EVENTS)
    )


def audit_transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit event timeline of each transaction, for tracing."""
    return build_event_timeline(read_feed(spark, data_dir, AUDIT_EVENTS))


def audit_daily_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily reliability and latency metrics for each source system."""
    return compute_service_levels(read_feed(spark, data_dir, AUDIT_EVENTS))


def audit_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and severity of each source system's outages, for incident reports."""
    return detect_outages(read_feed(spark, data_dir, AUDIT_EVENTS))
