"""Tests that check Gold KPIs against hand-calculated results for five quotes."""

import pytest

from copaylake.gold.generic_switches import flag_generic_switches
from copaylake.reports import REPORTS
from copaylake.silver.quotes import flag_quotes
from copaylake.sources.schemas import ALTERNATIVES, DRUGS, MEMBERS, PLANS, QUOTES
from copaylake.sources.stores import read_feeds
from tests.support.feeds import at, make_feed, collect_sorted_rows, write_feeds

_QUOTE_COLS = (
    "transaction_id",
    "patient_plan_type",
    "plan_id",
    "price_quote",
    "prior_auth_required",
    "step_therapy_flag",
)
_QUOTES = [
    ("t1", "Commercial", "silver", 25.0, "N", "N"),
    ("t2", "Commercial", "silver", 120.0, "Y", "N"),
    ("t3", "Commercial", "gold", 10.0, "N", "N"),
    ("t4", "DoD", "military", 5.0, "Y", "Y"),
    ("t5", "DoD", "military", 0.0, "N", "N"),
]
_OFFER_COLS = ("transaction_id", "alt_drug_type", "alt_price_quote")
_OFFERS = [
    ("t1", "generic", 5.0),
    ("t2", "generic", 20.0),
    ("t2", "therapeutic", 15.0),
    ("t3", "generic", 5.0),
    ("t4", "preferred_brand", 3.0),
]
_MEMBER_PLANS = ["silver", "silver", "gold", "military", "military"]

_EXPECTED = {
    "avg_oop_by_plan_type": [("Commercial", 155 / 3, 1, 3), ("DoD", 2.5, 0, 2)],
    "alt_savings_summary": [
        ("Commercial", "generic", 155 / 3, 10.0, 125 / 3, 3, 3),
        ("Commercial", "therapeutic", 120.0, 15.0, 105.0, 1, 1),
        ("DoD", "preferred_brand", 5.0, 3.0, 2.0, 1, 1),
    ],
    "prior_auth_rates_by_plan_type": [("Commercial", 1, 3), ("DoD", 1, 2)],
    "step_therapy_rates_by_plan_type": [("Commercial", 0, 3), ("DoD", 1, 2)],
    "avg_oop_by_plan": [
        ("gold", "Commercial", 10.0),
        ("military", "DoD", 2.5),
        ("silver", "Commercial", 72.5),
    ],
    "dod_vs_commercial_oop": [("Commercial", 60.0), ("DoD", 2.5)],
    "generic_switch_rate_by_plan": [
        ("gold", "Commercial", 1, 1, 1.0),
        ("military", "DoD", 2, 0, 0.0),
        ("silver", "Commercial", 2, 4, 2.0),
    ],
    "generic_switch_rate_by_plan_txn": [
        ("gold", "Commercial", 1, 1, 1.0),
        ("military", "DoD", 2, 0, 0.0),
        ("silver", "Commercial", 2, 2, 1.0),
    ],
    "generic_switch_rate_global": [("ALL", 5, 3, 0.6)],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    feeds = {
        QUOTES: [dict(zip(_QUOTE_COLS, row, strict=True)) for row in _QUOTES],
        ALTERNATIVES: [dict(zip(_OFFER_COLS, row, strict=True)) for row in _OFFERS],
        MEMBERS: [
            {"member_sk": member_sk, "plan_id": plan_id}
            for member_sk, plan_id in enumerate(_MEMBER_PLANS)
        ],
        PLANS: [],
        DRUGS: [],
    }
    return write_feeds(tmp_path_factory.mktemp("example"), feeds)


@pytest.mark.parametrize("name", _EXPECTED)
def test_kpi_matches_hand_calculated_result(spark, example_dir, name):
    assert collect_sorted_rows(REPORTS[name](spark, example_dir)) == _EXPECTED[name]


def test_savings_detail_excludes_quotes_without_alternatives(spark, example_dir):
    savings = collect_sorted_rows(
        REPORTS["alt_savings_detail"](spark, example_dir),
        "transaction_id",
        "potential_savings",
    )
    assert savings == [
        ("t1", 20.0),
        ("t2", 100.0),
        ("t2", 105.0),
        ("t3", 5.0),
        ("t4", 2.0),
    ]


def test_alternatives_without_drug_type_are_not_flagged_as_generic(spark, example_dir):
    quotes, alternatives = read_feeds(spark, example_dir, QUOTES, ALTERNATIVES)
    flags = flag_generic_switches(quotes, alternatives.drop("alt_drug_type"))
    assert (
        collect_sorted_rows(flags, "is_generic_alt", "is_cheaper_generic_switch")
        == [(False, False)] * 6
    )


@pytest.mark.parametrize(("threshold", "flags"), [(100.0, "NNYY"), (250.0, "NNNY")])
def test_high_cost_threshold_is_inclusive(spark, threshold, flags):
    quotes = make_feed(
        spark,
        QUOTES,
        *({"price_quote": price} for price in (None, 99.99, 100.0, 250.0)),
    )
    flagged = collect_sorted_rows(
        flag_quotes(quotes, threshold), "price_quote", "high_cost_flag"
    )
    assert "".join(flag for _, flag in flagged) == flags


@pytest.mark.parametrize(
    "time", ["'2025-03-04T10:06:07-05:00'", "TIMESTAMP_NTZ '2025-03-04 15:06:07'"]
)
def test_response_timestamp_is_normalized_from_string_or_ntz(spark, time):
    base_quotes = make_feed(spark, QUOTES, {}).drop("response_timestamp_utc")
    quotes = base_quotes.selectExpr("*", f"{time} AS response_timestamp_utc")
    assert collect_sorted_rows(flag_quotes(quotes), "response_timestamp_utc") == [
        (at("2025-03-04T15:06:07"),)
    ]
