"""Test that incremental merges give the same result regardless of batching, arrival order or replays."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from copaylake.incremental.daily import DailyQuoteKpis
from copaylake.incremental.ledger import ClaimLedger
from copaylake.incremental.quotes import CurrentQuotes
from copaylake.sources.schemas import CLAIMS, QUOTES
from copaylake.sources.scratch import materialize
from copaylake.sql import load_query
from tests.support.compare import assert_matches_sql
from tests.support.feeds import at, make_feed, collect_sorted_rows


def test_current_quotes_are_independent_of_arrival_order(
    spark, messy, messy_dir, tmp_path
):
    for batch_index in (2, 0, 0, 1, 2):
        CurrentQuotes(spark, str(tmp_path)).merge(
            make_feed(spark, QUOTES, *messy[QUOTES][batch_index::3])
        )
    assert_matches_sql(
        CurrentQuotes(spark, str(tmp_path)).read(),
        load_query("current_quotes"),
        messy_dir,
    )


def test_merge_does_not_read_existing_data_files(spark, messy, tmp_path):
    table = CurrentQuotes(spark, str(tmp_path))
    table.merge(make_feed(spark, QUOTES, *messy[QUOTES]))
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }
    for file in original_contents:
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("broken")
    table.merge(
        make_feed(
            spark,
            QUOTES,
            {"transaction_id": "T0", "response_timestamp_utc": at("2030-01-01")},
        )
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_sorted_rows(
        table.read().filter("transaction_id = 'T0'"), "response_timestamp_utc"
    ) == [(at("2030-01-01"),)]


def test_ledger_upserts_claims_and_permanently_deletes_reversed_claims(spark, tmp_path):
    def make_paid_claim(claim_id, day):
        return {
            "claim_id": claim_id,
            "claim_status": "PAID",
            "fill_date_utc": at(f"2025-01-0{day}"),
            "quantity": day,
        }

    def make_reversal(claim_id):
        return {"claim_id": claim_id, "claim_status": "REVERSED", "reversal_flag": "Y"}

    ledger = ClaimLedger(spark, str(tmp_path))
    steps = [
        (
            [
                make_paid_claim("a", 2),
                make_paid_claim("b", 1),
                make_reversal("c"),
                {"claim_id": "d"},
            ],
            [("a", 2), ("b", 1)],
        ),
        (
            [make_paid_claim("a", 3), make_reversal("b"), make_paid_claim("c", 1)],
            [("a", 3)],
        ),
        (
            [make_paid_claim("a", 1), make_paid_claim("b", 1), make_paid_claim("d", 1)],
            [("a", 3), ("d", 1)],
        ),
        ([], [("a", 3), ("d", 1)]),
    ]
    for batch, expected in steps:
        ledger.merge(make_feed(spark, CLAIMS, *batch))
        assert collect_sorted_rows(ledger.read(), "claim_id", "quantity") == expected


def test_failed_merge_leaves_ledger_unchanged_and_can_be_retried(spark, tmp_path):
    ledger = ClaimLedger(spark, str(tmp_path))
    ledger.merge(make_feed(spark, CLAIMS, {"claim_id": "a", "claim_status": "PAID"}))
    batch_df = make_feed(
        spark,
        CLAIMS,
        {"claim_id": "a", "reversal_flag": "Y"},
        {"claim_id": "b", "claim_status": "PAID"},
    )
    failing_column = F.when(
        F.col("claim_id") == "b", F.raise_error("the disk went away")
    ).cast("string")
    with pytest.raises(Exception, match="the disk went away"):
        ledger.merge(
            materialize(batch_df, "delivery").withColumn("ndc", failing_column)
        )
    assert collect_sorted_rows(ledger.read(), "claim_id") == [("a",)]
    ledger.merge(batch_df)
    assert collect_sorted_rows(ledger.read(), "claim_id") == [("b",)]


def test_batch_refreshes_only_affected_days_and_is_idempotent(spark, tmp_path):
    def make_quote(transaction_id, timestamp, price):
        return {
            "transaction_id": transaction_id,
            "response_timestamp_utc": timestamp and at(timestamp),
            "price_quote": price,
        }

    kpis = DailyQuoteKpis(spark, str(tmp_path))
    duplicate_quote = make_quote("a", "2025-01-01T23:00", 10.0)
    kpis.apply(
        make_feed(
            spark,
            QUOTES,
            duplicate_quote,
            make_quote("b", "2025-01-02", 100.0),
            make_quote(None, None, None),
        ),
        "first",
    )
    late_batch_df = make_feed(
        spark, QUOTES, duplicate_quote, make_quote("c", "2025-01-01", 40.0)
    )
    expected_refreshed_row = (date(2025, 1, 1), None, 3, 2, 0, 0, 20.0)
    for _ in range(2):
        assert collect_sorted_rows(kpis.apply(late_batch_df, "late")) == [
            expected_refreshed_row
        ]
    assert collect_sorted_rows(kpis.read()) == [
        (None, None, 1, 0, 0, 0, None),
        expected_refreshed_row,
        (date(2025, 1, 2), None, 1, 1, 1, 0, 100.0),
    ]
