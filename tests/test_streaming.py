"""Streaming job tests covering late, duplicate and out-of-order rows, restarts and replays."""

import os
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from copaylake.functions.times import SECONDS_PER_DAY, utc_date
from copaylake.sources.schemas import (
    AUDIT_EVENTS,
    DRUGS,
    FEED_SCHEMAS,
    PLANS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.stores import read_feed, read_feeds
from copaylake.sql import load_query
from copaylake.streaming.answers import RequestOutcomes
from copaylake.streaming.audit import AuditIngest, DailyEventKpis, FailureAlerts
from copaylake.streaming.cases import CaseStatus
from copaylake.streaming.quotes import HourlyQuoteKpis, SilverQuotes
from copaylake.streaming.savings import DailySavings
from copaylake.streaming.sessions import PriceCheckSessions
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.feeds import make_arrow_table, at, collect_sorted_rows


class StreamJobRunner:
    """Test harness that restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, spark, tmp_path, job, *job_args):
        self.inbox = tmp_path / "inbox"
        self.folder = tmp_path / "job"
        self.feeds = job.feeds
        self.new_job = lambda: job(spark, str(self.folder), *job_args)

    def drop_off(self, rows_by_feed):
        for name in self.feeds:
            (self.inbox / name).mkdir(parents=True, exist_ok=True)
        for name, rows in rows_by_feed.items():
            pq.write_table(
                make_arrow_table(FEED_SCHEMAS[name], rows),
                self.inbox / name / f"{uuid.uuid4()}.parquet",
            )

    def deliver(self, rows_by_feed):
        self.drop_off(rows_by_feed)
        return self.new_job().catch_up(str(self.inbox))

    def forget_last_commit(self):
        """Simulate a crash after the job writes its tables but before Spark commits the batch."""
        commit = max(Path(self.folder, "checkpoint", "commits").glob("[0-9]*"))
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)

    def deliver_in_thirds(self, feeds):
        for batch_index in range(3):
            result = self.deliver(
                {name: feeds[name][batch_index::3] for name in self.feeds}
            )
            if batch_index == 1:
                self.forget_last_commit()
        return result


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (SilverQuotes, "stream_silver_price_quote"),
        (HourlyQuoteKpis, "stream_hourly_quote_kpis"),
        (RequestOutcomes, "stream_request_quote_match"),
        (DailySavings, "stream_alt_savings"),
        (FailureAlerts, "stream_audit_failure_alerts"),
        (DailyEventKpis, "stream_event_kpis"),
        (CaseStatus, "stream_pa_case_status"),
        (PriceCheckSessions, "stream_price_check_sessions"),
    ],
)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, messy, messy_dir, tmp_path, job, name
):
    dimensions = (
        read_feeds(spark, messy_dir, PLANS, DRUGS) if job is SilverQuotes else []
    )
    result = StreamJobRunner(spark, tmp_path, job, *dimensions).deliver_in_thirds(messy)
    assert_matches_sql(result, load_query(name), messy_dir)


def test_audit_events_are_ingested_exactly_once(spark, messy, messy_dir, tmp_path):
    events = read_feed(spark, messy_dir, AUDIT_EVENTS).distinct()
    bronze = StreamJobRunner(spark, tmp_path, AuditIngest).deliver_in_thirds(messy)
    assert_same_rows(
        bronze, events.withColumn("event_date", utc_date("event_timestamp_utc"))
    )


def _events(timestamp, success_flags):
    rows = [
        {
            "audit_event_id": event_id,
            "event_timestamp_utc": at(timestamp),
            "success_flag": flag,
        }
        for event_id, flag in success_flags.items()
    ]
    return {AUDIT_EVENTS: rows}


def test_late_events_retract_and_retrigger_alert(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, FailureAlerts)
    timestamp = "2025-01-01T00:04"
    window_starts = [
        (at(start),)
        for start in ("2024-12-31T23:50", "2024-12-31T23:55", "2025-01-01T00:00")
    ]
    assert (
        collect_sorted_rows(
            runner.deliver(_events(timestamp, dict.fromkeys("abc", "N"))),
            "window_start",
        )
        == window_starts
    )
    assert runner.deliver(
        _events(timestamp, dict.fromkeys("xyz", "Y") | {"a": "N"})
    ).isEmpty()
    assert (
        collect_sorted_rows(
            runner.deliver(_events(timestamp, {"d": "N"})), "event_cnt", "failed_cnt"
        )
        == [(7, 4)] * 3
    )


def test_late_event_updates_closed_day(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, DailyEventKpis)
    runner.drop_off(_events("2025-01-01T12:00", {"a": "N", "b": "Y"}))
    open_day_row = (date(2025, 1, 4), None, 1, 0, None, False)
    initial_kpis = runner.deliver(_events("2025-01-04", {"c": "Y"}))
    assert collect_sorted_rows(initial_kpis) == [
        (date(2025, 1, 1), None, 2, 1, None, True),
        open_day_row,
    ]
    updated_kpis = runner.deliver(
        _events("2025-01-01T12:00", {"a": "N", "straggler": "N"})
    )
    assert collect_sorted_rows(updated_kpis) == [
        (date(2025, 1, 1), None, 3, 2, None, True),
        open_day_row,
    ]


@pytest.mark.parametrize(
    "job",
    [AuditIngest, FailureAlerts, HourlyQuoteKpis, RequestOutcomes, PriceCheckSessions],
)
def test_batch_reads_and_writes_only_affected_and_adjacent_day_partitions(
    spark, tmp_path, job
):
    def make_feeds_for_days(*days):
        timestamps = [f"2025-01-{day} 12:00:00" for day in days]
        feeds = {
            AUDIT_EVENTS: [
                {"audit_event_id": ts, "event_timestamp_utc": at(ts)}
                for ts in timestamps
            ],
            QUOTES: [
                {"transaction_id": ts, "response_timestamp_utc": at(ts)}
                for ts in timestamps
            ],
            REQUESTS: [
                {"transaction_id": ts, "member_sk": 1, "ts_request_utc": ts}
                for ts in timestamps
            ],
        }
        return {name: feeds[name] for name in job.feeds}

    runner = StreamJobRunner(spark, tmp_path, job)
    runner.deliver(make_feeds_for_days(10, 15, 20))
    unaffected_files = [
        file
        for day in (10, 20)
        for file in runner.folder.glob(f"*/day=2025-01-{day}/**/*.parquet")
    ]
    for file in unaffected_files:
        # Corrupt the file deliberately: reading it would fail, and rewriting its partition would replace it.
        file.write_text("broken")
    runner.deliver(make_feeds_for_days(15))
    assert unaffected_files and all(
        file.read_text() == "broken" for file in unaffected_files
    )


def test_late_request_merges_sessions_across_month_boundary(spark, tmp_path):
    def make_requests(*timestamps):
        return {
            REQUESTS: [
                {"member_sk": 1, "transaction_id": ts, "ts_request_utc": ts}
                for ts in timestamps
            ]
        }

    runner = StreamJobRunner(spark, tmp_path, PriceCheckSessions)
    assert (
        runner.deliver(
            make_requests(
                "2025-01-31 23:10:00", "2025-01-31 23:40:00", "2025-02-01 00:40:00"
            )
        ).count()
        == 2
    )
    merged = runner.deliver(make_requests("2025-02-01 00:10:00"))
    assert collect_sorted_rows(merged) == [
        (1, at("2025-01-31T23:10"), at("2025-02-01T00:40"), 4, 0)
    ]


def test_request_matches_earliest_quote_regardless_of_arrival_order(spark, tmp_path):
    def make_quote(timestamp):
        return {
            QUOTES: [{"transaction_id": "t", "response_timestamp_utc": at(timestamp)}]
        }

    runner = StreamJobRunner(spark, tmp_path, RequestOutcomes)
    steps = [
        (
            {
                REQUESTS: [
                    {"transaction_id": "t", "ts_request_utc": "2025-01-31T23:58:00Z"}
                ]
            },
            (None, "unanswered"),
        ),
        (make_quote("2025-02-01T00:03"), (300_000, "answered")),
        (make_quote("2025-01-31T23:58:00.0019"), (1, "answered")),
        (make_quote("2025-02-01T00:01"), (1, "answered")),
    ]
    for batch, expected in steps:
        assert collect_sorted_rows(runner.deliver(batch), "wait_ms", "outcome") == [
            expected
        ]


def test_running_job_processes_backlog_one_file_per_trigger(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, AuditIngest)
    for event_id in "aab":
        runner.drop_off(_events("2025-01-01", {event_id: "Y"}))
    job = runner.new_job()
    query = job.start(str(runner.inbox), every="100 milliseconds", maxFilesPerTrigger=1)
    try:
        query.processAllAvailable()
        assert query.lastProgress.batchId >= 2
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "audit_event_id") == [("a",), ("b",)]


def test_missing_input_dir_raises_and_empty_input_dir_warns(spark, tmp_path, caplog):
    job = AuditIngest(spark, str(tmp_path / "job"))
    with pytest.raises(FileNotFoundError, match="inbox"):
        job.catch_up(str(tmp_path / "inbox"))
    (tmp_path / "inbox").mkdir()
    assert job.catch_up(str(tmp_path / "inbox")).isEmpty()
    assert f"Nothing of {AUDIT_EVENTS} has arrived" in caplog.text


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, AuditIngest)
    runner.deliver(_events("2025-01-01", {"prompt": "Y"}))
    processed_files = set(runner.inbox.rglob("*.parquet"))
    runner.drop_off(_events("2025-01-01", {"restored": "Y"}))
    (restored_file,) = set(runner.inbox.rglob("*.parquet")) - processed_files
    os.utime(restored_file, (restored_file.stat().st_mtime - 90 * SECONDS_PER_DAY,) * 2)
    assert collect_sorted_rows(runner.deliver({}), "audit_event_id") == [
        ("prompt",),
        ("restored",),
    ]


def test_totals_are_correct_after_single_file_batches_and_replay(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, HourlyQuoteKpis)
    quotes = [
        {"transaction_id": str(i), "response_timestamp_utc": at("2025-01-01")}
        for i in range(4)
    ]
    for quote in quotes[:3]:
        runner.drop_off({QUOTES: [quote, quotes[0]]})
    runner.new_job().catch_up(str(runner.inbox), maxFilesPerTrigger=1)
    runner.forget_last_commit()
    assert collect_sorted_rows(runner.deliver({QUOTES: quotes}), "quote_cnt") == [(4,)]


def test_stream_does_not_modify_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamJobRunner(spark, tmp_path, AuditIngest).deliver(
        _events("2025-01-01", {"a": "Y"})
    )
    assert spark.conf.getAll == original_conf
