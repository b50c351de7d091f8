"""Tests for distinguishing outages from the baseline failure rate."""

from datetime import timedelta

from copaylake.operations.audit import audit_outage_periods, detect_outages
from copaylake.sources.schemas import AUDIT_EVENTS
from tests.support.feeds import at, make_feed, collect_sorted_rows


def _events(transaction_id: str, success_flag: str, *minute_offsets: int) -> list[dict]:
    return [
        {
            "audit_event_id": f"{transaction_id} at {minute}",
            "transaction_id": transaction_id,
            "event_timestamp_utc": at("2025-01-01") + timedelta(minutes=minute),
            "success_flag": success_flag,
        }
        for minute in minute_offsets
    ]


def test_detect_outages_merges_across_low_traffic_gap_and_ignores_retries(spark):
    baseline = [
        _events(f"usual {n}", "Y" if n % 30 else "N", 2000 + 7 * n) for n in range(600)
    ]
    retries = [
        _events("retried", "N", 60, 61, 62),
        _events("stubborn", "N", *range(300, 400, 5)),
    ]
    outage_failures = [
        _events(f"lost {minute}", "N", minute, minute + 1)
        for minute in (*range(600, 604), *range(630, 634))
    ]
    outage_successes = [_events("spared", "Y", 615)]
    events = make_feed(
        spark,
        AUDIT_EVENTS,
        *sum(baseline + retries + outage_failures * 2 + outage_successes, []),
    )
    outages = collect_sorted_rows(
        detect_outages(events),
        "outage_start",
        "outage_end",
        "txn_cnt",
        "failed_txn_cnt",
    )
    assert outages == [(at("2025-01-01T10:00"), at("2025-01-01T10:40"), 9, 8)]


def test_detects_long_severe_outages_in_sample_audit_log(spark, large_dir):
    outages = audit_outage_periods(spark, large_dir).collect()
    assert 3 <= len(outages) <= 10
    assert all(
        row.outage_end - row.outage_start >= timedelta(hours=1)
        and row.failure_rate > 0.5
        for row in outages
    )
