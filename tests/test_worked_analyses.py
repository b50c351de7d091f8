"""Tests that check reports against hand-calculated results on a small synthetic dataset.

Member 1 is quoted an expensive brand drug, fills the offered generic, refills it early, and switches to
the brand in April. Member 2 requests a quote before enrollment, and their only claim is reversed.
"""

from datetime import date

import pytest

from copaylake.reports import REPORTS
from copaylake.sources import schemas
from tests.support.feeds import at, collect_sorted_rows, write_feeds

BRAND, GENERIC = "00001-0001-01", "00002-0002-02"


def _day(month: int, day: int) -> date:
    return date(2025, month, day)


def _make_rows(columns: str, *rows: tuple, **common_fields: object) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in rows
    ]


_SAMPLE_FEEDS = {
    schemas.MEMBERS: _make_rows(
        "member_sk enrollment_start_date", (1, _day(1, 1)), (2, _day(2, 1)), plan_id="P"
    ),
    schemas.PLANS: _make_rows(
        "plan_sk plan_id plan_type deductible_individual oop_max_individual",
        (1, "P", "DoD", 25, 100),
    ),
    schemas.DRUGS: _make_rows(
        "drug_sk ndc is_generic",
        (1, BRAND, "N"),
        (2, GENERIC, "Y"),
        drug_class="statin",
    ),
    schemas.PHARMACIES: _make_rows(
        "pharmacy_sk pharmacy_type", (1, "retail"), (2, "retail")
    ),
    schemas.PRESCRIBERS: _make_rows(
        "prescriber_sk", (1,), (2,), specialty="heart", npi="0000000000"
    ),
    schemas.REQUESTS: _make_rows(
        "transaction_id member_sk prescriber_sk ndc ts_request_utc",
        ("t1", 1, 1, BRAND, "2025-01-10T10:00:00Z"),
        ("t2", 2, 2, GENERIC, "2025-01-20T10:00:00Z"),
        ("t3", 1, 2, GENERIC, "2025-01-21T10:00:00Z"),
        plan_sk=1,
    ),
    schemas.QUOTES: _make_rows(
        "transaction_id drug_ndc requested_quantity price_quote prior_auth_required step_therapy_flag"
        " response_timestamp_utc",
        ("t1", BRAND, 30, 120.0, "Y", "N", at("2025-01-10T10:00:02")),
        ("t2", GENERIC, 90, 10.0, "N", "N", at("2025-01-20T10:00:04")),
        ("t3", GENERIC, 30, 15.0, "N", "Y", at("2025-01-21T10:00:06")),
        plan_id="P",
        patient_plan_type="DOD",
    ),
    schemas.ALTERNATIVES: _make_rows(
        "alt_row_id transaction_id alt_drug_ndc alt_drug_type alt_price_quote",
        ("a1", "t1", GENERIC, "generic", 12.0),
    ),
    schemas.CLAIMS: _make_rows(
        "claim_id member_sk ndc fill_date_utc pharmacy_sk quantity days_supply paid_amount member_oop_amount",
        ("c1", 1, GENERIC, at("2025-01-12"), 1, 30, 30, 20.0, 10.0),
        ("c1", 1, GENERIC, at("2025-01-12"), 1, 30, 30, 20.0, 10.0),
        ("c2", 1, GENERIC, at("2025-01-22"), 2, 30, 30, 40.0, 20.0),
        ("c3", 1, BRAND, at("2025-04-01"), 1, 10, 10, 100.0, 80.0),
        ("c4", 2, GENERIC, at("2025-01-21"), 1, 90, 90, 5.0, 5.0),
        plan_sk=1,
        claim_status="PAID",
    )
    + [{"claim_id": "c4", "reversal_flag": "Y"}],
    schemas.RULES: _make_rows(
        "rule_id ndc rule_type max_quantity effective_start_date effective_end_date",
        ("r1", BRAND, "PA", None, _day(1, 1), None),
        ("r2", BRAND, "PA", None, _day(2, 1), _day(2, 28)),
        ("r3", GENERIC, "QUANTITY_LIMIT", 30, _day(1, 1), None),
        ("r4", BRAND, "STEP_THERAPY", None, _day(3, 1), None),
        plan_id="P",
        is_active="Y",
    ),
    schemas.PRIOR_AUTHS: _make_rows(
        "pa_request_id transaction_id ndc request_timestamp_utc decision_status decision_timestamp_utc appeal_flag",
        (
            "p1",
            "t1",
            BRAND,
            at("2025-01-10T12:00"),
            "DENIED",
            at("2025-01-11T12:00"),
            "N",
        ),
        (
            "p1",
            "t1",
            BRAND,
            at("2025-01-10T12:00"),
            "APPROVED",
            at("2025-01-12T12:00"),
            "Y",
        ),
        ("p2", "t3", GENERIC, at("2025-01-11T09:00"), "PENDING", None, "N"),
        member_sk=1,
    ),
    schemas.AUDIT_EVENTS: _make_rows(
        "audit_event_id event_type event_timestamp_utc success_flag latency_ms retry_count",
        ("e1", "RECEIVED", at("2025-01-10T10:00:00"), "Y", 100, 0),
        ("e2", "ERROR", at("2025-01-10T10:00:01"), "N", 300, 1),
        ("e3", "RESPONDED", at("2025-01-10T10:00:02"), "Y", -1, 0),
        transaction_id="t1",
    ),
}

# Expected rows per report. An optional leading string lists the columns to compare; the default is all columns.
_EXPECTED = {
    "medication_adherence": [
        (1, "statin", 3, _day(1, 12), _day(4, 10), 50, 39, 50 / 89)
    ],
    "early_refills": [(1, GENERIC, _day(1, 22), _day(1, 12), 30, 20, 40)],
    "member_oop_by_plan_and_segment": [("P", None, 3, 1, 110, 160, 110 / 3)],
    "member_oop_accumulator": [
        "ytd_oop deductible_met oop_max_met",
        (10, False, False),
        (30, True, False),
        (110, True, True),
    ],
    "spend_per_member_month": [
        (_day(1, 1), None, 1, 2, 60, 30),
        (_day(4, 1), None, 2, 1, 50, 40),
    ],
    "pharmacy_price_index": ["pharmacy_sk price_index", (1, 210 / 225), (2, 60 / 45)],
    "quote_claim_accuracy": [
        "claim_id days_to_fill price_gap",
        ("c1", None, None),
        ("c2", 1, 5),
        ("c3", None, None),
    ],
    "quote_abandonment_rates": [(False, False, 2, 1, 0.5), (True, True, 1, 0, 0)],
    "realized_generic_switch_rate": [("DOD", 1, 1, 1)],
    "pa_fill_outcomes": [
        ("APPROVED", None, 1, 0, 0, None),
        ("PENDING", None, 1, 1, 1, 1),
    ],
    "drug_spend_trend_drivers": [
        "total_cost cost_index use_index",
        (90, None, None),
        (180, 2, 1 / 6),
    ],
    "formulary_rule_match": [
        "transaction_id rule_id",
        ("t1", "r1"),
        ("t2", "r3"),
        ("t3", "r3"),
    ],
    "formulary_rule_timeline": [
        "rule_id valid_from valid_to",
        ("r1", _day(1, 1), _day(1, 31)),
        ("r1", _day(3, 1), date.max),
        ("r2", _day(2, 1), _day(2, 28)),
        ("r3", _day(1, 1), date.max),
        ("r4", _day(3, 1), date.max),
    ],
    "formulary_flag_audit": [("P", 3, 0, 0, 0, 1, 1)],
    "step_therapy_compliance": [
        ("c3", 1, "P", BRAND, _day(4, 1), _day(1, 22), "step_met")
    ],
    "audit_trail_gaps": [
        (transaction_id, f"{step}_not_logged")
        for transaction_id in ("t2", "t3")
        for step in ("receipt", "response")
    ],
    "audit_transaction_timeline": [
        "step_no gap_ms failures_so_far",
        (1, None, 0),
        (2, 1000, 1),
        (3, 1000, 1),
    ],
    "audit_daily_service_levels": [(_day(1, 10), None, 3, 1, 2 / 3, 100, 300)],
    "pa_daily_backlog": [(_day(1, 10), 1, 0, 1), (_day(1, 11), 1, 1, 1)],
    "pa_turnaround_by_channel": [(None, 2, 1, 0, 1, 1, 48, 48)],
    "prior_auth_rate_by_drug_class": [("DOD", "statin", 3, 1, 1 / 3)],
    "request_eligibility_check": [
        "member_sk verdict",
        (1, "eligible"),
        (1, "eligible"),
        (2, "not_enrolled"),
    ],
    "request_funnel_by_channel": [(None, 3, 3, 1, 2, 1, 4, 5.8)],
    "prescriber_generic_scorecard": [
        "prescriber_sk txn_cnt generic_rate specialty_rank",
        (1, 1, 0, 2),
        (2, 2, 1, 1),
    ],
    "transaction_overview": [
        "lowest_price alt_cnt pa_cnt event_cnt",
        (10, 0, 0, 0),
        (15, 0, 1, 0),
        (120, 1, 1, 3),
    ],
    "restriction_rates_by_plan_type": [("DOD", 3, 1 / 3, 1 / 3, 2 / 3)],
    "silver_quote_normalized": ["patient_plan_type plan_id", *[("DoD", "P")] * 3],
    "silver_prescriber": [
        (prescriber_sk, None, "heart", *[None] * 9) for prescriber_sk in (1, 2)
    ],
    "clean_quote_kpi_build": [("DoD", 3, 0, 0, 3, 145 / 3, 1 / 3, 1 / 3, 1 / 3, 1 / 3)],
    "public_price_release": [
        (drug, 2025, "DoD", "retail", True, None, None, None, None)
        for drug in (BRAND, GENERIC)
    ],
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("story"), _SAMPLE_FEEDS)


@pytest.mark.parametrize("name", _EXPECTED)
def test_report_matches_hand_calculated_result(spark, story_dir, name):
    first, *rest = _EXPECTED[name]
    columns, expected_rows = (
        (first.split(), rest) if isinstance(first, str) else ([], [first, *rest])
    )
    assert collect_sorted_rows(REPORTS[name](spark, story_dir), *columns) == [
        pytest.approx(row) for row in expected_rows
    ]


def test_public_release_includes_metrics_for_cells_meeting_min_persons(
    spark, story_dir
):
    cells = REPORTS["public_price_release"](spark, story_dir, min_persons=1)
    assert collect_sorted_rows(
        cells, "claim_cnt", "person_cnt", "median_price", "p90_price"
    ) == [(1, 1, 240, 240), (2, 1, 15, 19)]
