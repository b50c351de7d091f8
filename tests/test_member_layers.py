"""Tests for the member jobs, which adapt to the available tables and columns."""

from pathlib import Path

import pytest

from copaylake.gold.generic_switches import SWITCH_RATE
from copaylake.gold.plan_prices import PRICE_BY_PLAN, PRICE_BY_PLAN_TYPE
from copaylake.plans.members import (
    build_member_gold,
    build_member_silver,
    load_with_fallback,
)
from copaylake.privacy.columns import find_pii_columns
from copaylake.silver.members import (
    join_members,
    find_member_join_key,
    require_member_join_key,
)
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import ALTERNATIVES, CLAIMS, MEMBERS, QUOTES
from copaylake.sources.stores import FolderStore, read_feed
from copaylake.sql import load_query
from tests.support.compare import assert_matches_sql
from tests.support.feeds import make_feed, collect_sorted_rows, table

_QUOTE = {
    "transaction_id": "t",
    "plan_id": "p",
    "patient_plan_type": "DoD",
    "price_quote": 9.0,
}
_OFFER = {"transaction_id": "t", "alt_drug_type": "Generic", "alt_price_quote": 4.0}


@pytest.fixture
def lake(spark, tmp_path):
    return [
        FolderStore(spark, str(tmp_path / layer))
        for layer in ("bronze", "silver", "gold")
    ]


def test_builds_silver_and_gold_from_bronze_with_csv_fallback(
    spark, small_dir, lake, tmp_path, caplog
):
    bronze, silver, gold = lake
    landing = Landing(spark, str(tmp_path / "sample"))
    bronze.write_all(
        {name: read_feed(spark, small_dir, name) for name in (QUOTES, ALTERNATIVES)}
    )
    landing.write_all(
        {name: read_feed(spark, small_dir, name) for name in (CLAIMS, MEMBERS)}
    )

    report = build_member_silver([str(tmp_path / "raw"), landing.root], bronze, silver)
    assert collect_sorted_rows(
        report.selectExpr(*report.columns[:4], "output_cnt > input_cnt")
    ) == [
        ("alt_silver", "bronze", None, None, False),
        ("claims_silver", "csv", None, None, False),
        ("price_silver", "bronze", "plan_id", "plan", True),
    ]
    assert f"{CLAIMS} has no column plan_id" in caplog.text
    assert not find_pii_columns(silver.read("price_silver"))

    tables = build_member_gold(silver, gold)
    assert list(tables) == [PRICE_BY_PLAN, PRICE_BY_PLAN_TYPE, SWITCH_RATE]
    for name, kpi_df in tables.items():
        assert_matches_sql(kpi_df, load_query(name), small_dir)


@pytest.mark.parametrize("raw", ["", "nowhere"])
def test_missing_feed_error_lists_searched_paths(lake, tmp_path, raw):
    with pytest.raises(
        FileNotFoundError, match=f"bronze/{CLAIMS}.*({CLAIMS}.csv|nowhere)"
    ):
        load_with_fallback(CLAIMS, lake[0], [str(tmp_path / raw)])


def test_member_join_key_takes_precedence_over_plan_key(spark):
    members = make_feed(spark, MEMBERS, {"member_sk": 1, "plan_id": "enrolled"})
    fact_df = table(
        spark, "plan_id string, member_sk bigint", [("billed", 1), ("billed", None)]
    )
    join_key = find_member_join_key(fact_df, members)
    assert join_key == ("member_sk", "member")
    enriched_df = join_members(fact_df, members, join_key)
    assert collect_sorted_rows(enriched_df, "plan_id", "member_plan_id") == [
        ("billed", None),
        ("billed", "enrolled"),
    ]


def test_missing_join_key_error_lists_columns_of_both_tables(spark):
    with pytest.raises(ValueError, match="alt_row_id.*member_sk"):
        require_member_join_key(
            make_feed(spark, ALTERNATIVES), make_feed(spark, MEMBERS)
        )


@pytest.mark.parametrize(
    ("dropped", "expected"),
    [
        (
            ["patient_plan_type"],
            {PRICE_BY_PLAN: [("p", 9.0)], SWITCH_RATE: [("p", 1, 1, 1.0)]},
        ),
        (["plan_id", "patient_plan_type"], {SWITCH_RATE: [("ALL", 1, 1, 1.0)]}),
        (
            ["plan_id", "transaction_id"],
            {PRICE_BY_PLAN: [("DoD", 9.0)], PRICE_BY_PLAN_TYPE: [("DoD", 9.0)]},
        ),
    ],
)
def test_kpis_adapt_to_available_columns(spark, lake, caplog, dropped, expected):
    bronze, _, gold = lake
    bronze.write(QUOTES, make_feed(spark, QUOTES, _QUOTE).drop(*dropped))
    bronze.write(ALTERNATIVES, make_feed(spark, ALTERNATIVES, _OFFER))
    assert {
        name: collect_sorted_rows(kpi_df)
        for name, kpi_df in build_member_gold(bronze, gold).items()
    } == expected
    assert "Skipped" in caplog.text


def test_missing_alternatives_table_is_treated_as_empty(spark, lake, caplog):
    bronze, _, gold = lake
    bronze.write(QUOTES, make_feed(spark, QUOTES, _QUOTE))
    assert list(build_member_gold(bronze, gold)) == [PRICE_BY_PLAN, PRICE_BY_PLAN_TYPE]
    assert not gold.exists(SWITCH_RATE)
    assert f"{ALTERNATIVES} is missing" in caplog.text
    assert f"{CLAIMS} is missing" in caplog.text


@pytest.mark.parametrize("has_table", [False, True])
def test_gold_build_fails_on_missing_or_empty_quotes_before_writing(
    spark, lake, has_table
):
    bronze, _, gold = lake
    if has_table:
        bronze.write(QUOTES, make_feed(spark, QUOTES))
    with pytest.raises(ValueError, match="quotes are missing"):
        build_member_gold(bronze, gold)
    assert not Path(gold.root).exists()


def test_bronze_and_silver_yield_same_kpis_with_member_join_key(spark, lake):
    bronze, silver, gold = lake
    quotes = make_feed(
        spark, QUOTES, _QUOTE, _QUOTE | {"transaction_id": "u", "price_quote": 3.0}
    )
    members = [
        {"member_sk": i, "member_id": member_id} for i, member_id in enumerate("ttu")
    ]
    bronze.write(QUOTES, quotes.selectExpr("*", "transaction_id AS member_id"))
    bronze.write(ALTERNATIVES, make_feed(spark, ALTERNATIVES, _OFFER))
    bronze.write_all(
        {MEMBERS: make_feed(spark, MEMBERS, *members), CLAIMS: make_feed(spark, CLAIMS)}
    )
    build_member_silver([], bronze, silver)
    for source in (bronze, silver):
        assert {
            name: collect_sorted_rows(kpi_df)
            for name, kpi_df in build_member_gold(source, gold).items()
        } == {
            PRICE_BY_PLAN: [("p", "DoD", 7.0)],
            PRICE_BY_PLAN_TYPE: [("DoD", 7.0)],
            SWITCH_RATE: [("p", "DoD", 2, 2, 1.0)],
        }
