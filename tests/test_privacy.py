"""Tests for de-identification and tokenization. All secrets and PII values are synthetic."""

import hashlib
import hmac
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from copaylake.functions.tokens import Tokenizer
from copaylake.privacy.anonymity import QUASI_IDENTIFIERS, member_reidentification_risk
from copaylake.privacy.columns import PII_COLUMN_NAMES, deidentify
from copaylake.privacy.extract import tokenize_claims, write_claims_extract
from copaylake.privacy.sweep import scrub_pii_columns
from copaylake.sources.schemas import CLAIMS, MEMBERS, PLANS, PRESCRIBERS, REQUESTS
from copaylake.sources.stores import FolderStore, read_feeds
from tests.support.compare import assert_same_table
from tests.support.feeds import (
    make_arrow_table,
    make_feed,
    collect_sorted_rows,
    table,
    write_feeds,
)
from tests.support.plans import get_explain_output

_SECRET = b"a made-up secret for the tests"


def _expected_token(
    namespace: str, identifier: str | None, secret: bytes = _SECRET
) -> str | None:
    if identifier is None:
        return None
    return hmac.new(
        secret, f"{namespace}:{identifier}".encode(), hashlib.sha256
    ).hexdigest()


def test_anonymity_group_size_counts_distinct_people_not_enrollments(spark, tmp_path):
    same_person_rows = [
        {"member_sk": i, "member_id": "the same", "gender": "U"} for i in range(11)
    ]
    distinct_person_rows = [
        {"member_sk": i, "gender": "F", "risk_score": float(i)} for i in range(11, 22)
    ]
    risk_df = member_reidentification_risk(
        spark, write_feeds(tmp_path, {MEMBERS: same_person_rows + distinct_person_rows})
    )
    metrics = [
        row[1:]
        for row in collect_sorted_rows(
            risk_df, "known_attributes", "smallest_group", "unique_cnt", "exposed_cnt"
        )
    ]
    assert metrics == [(1, 11, 11)] * 9 + [(1, 22, 22)]
    assert set(deidentify(make_feed(spark, MEMBERS), MEMBERS).columns) == {
        "member_sk",
        "member_id",
        *QUASI_IDENTIFIERS,
    }


def test_deidentify_matches_full_column_names_case_insensitively(spark, caplog):
    df = table(
        spark,
        "SSN string, plan_name string, Npi string, npi_bucket string",
        [("000-00", "a", "b", "c")],
    )
    with caplog.at_level(logging.INFO, "copaylake"):
        deidentified_df = deidentify(df, "people", extra_names=["NPI"])
    assert (
        deidentified_df.columns
        == deidentify(deidentified_df, "people").columns
        == ["plan_name", "npi_bucket"]
    )
    assert "people: SSN, Npi" in caplog.text
    assert "000-00" not in caplog.text
    assert len(PII_COLUMN_NAMES) == 46


def test_scrub_copies_only_tables_with_pii(spark, small_dir, tmp_path):
    target_store = FolderStore(spark, str(tmp_path))
    report = scrub_pii_columns(FolderStore(spark, small_dir), target_store, ["npi"])
    assert {path.name for path in tmp_path.iterdir()} == {
        MEMBERS,
        PRESCRIBERS,
        REQUESTS,
    }
    for name, column in collect_sorted_rows(report, "table_name", "column_name"):
        assert column not in target_store.read(name).columns


def test_scrub_returns_empty_report_for_tables_without_pii(spark, small_dir, tmp_path):
    assert scrub_pii_columns(
        FolderStore(spark, small_dir), FolderStore(spark, str(tmp_path)), tables=[PLANS]
    ).isEmpty()


def test_scrub_never_overwrites_its_source(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.write(MEMBERS, table(spark, "member_sk bigint, ssn string", [(1, "000-00")]))
    with pytest.raises(ValueError, match="its own source"):
        scrub_pii_columns(store, store, tables=[MEMBERS])
    assert collect_sorted_rows(store.read(MEMBERS)) == [(1, "000-00")]


@pytest.mark.parametrize("secret", [_SECRET, bytes(range(64)), bytes(range(200))])
def test_tokens_are_standard_hmacs(spark, secret):
    identifiers = ["a", "A", "a ", "", "水", None]
    df = table(spark, "id string", [(identifier,) for identifier in identifiers])
    tokens = df.select("id", Tokenizer(spark, secret).token("claim", F.col("id")))
    assert dict(collect_sorted_rows(tokens)) == {
        identifier: _expected_token("claim", identifier, secret)
        for identifier in identifiers
    }


def test_tokenizer_rejects_short_secret(spark):
    with pytest.raises(ValueError, match="at least"):
        Tokenizer(spark, b"short")


def test_secret_does_not_leak_into_query_plans(spark, messy_dir):
    extract_df = tokenize_claims(
        *read_feeds(spark, messy_dir, CLAIMS, MEMBERS), _SECRET
    )
    extract_df.collect()
    explain_output = get_explain_output(extract_df, "extended").lower()
    for pad in (0, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in _SECRET).hex() not in explain_output


def test_extract_contains_deduplicated_tokenized_claims(
    spark, messy, messy_dir, tmp_path
):
    members_by_sk = {member["member_sk"]: member for member in messy[MEMBERS]}

    def build_expected_row(claim: dict) -> dict:
        member = members_by_sk.get(claim["member_sk"], {})
        return {
            "claim_token": _expected_token("claim", claim["claim_id"]),
            "member_token": _expected_token("member", member.get("member_id")),
            "fill_year": claim["fill_date_utc"] and claim["fill_date_utc"].year,
            **{column: member.get(column) for column in ("gender", "age_band")},
            **{
                column: claim[column]
                for column in (
                    "ndc",
                    "paid_amount",
                    "member_oop_amount",
                    "claim_status",
                )
            },
        }

    extract_df = write_claims_extract(spark, messy_dir, _SECRET, str(tmp_path))
    distinct_claims = {tuple(claim.values()): claim for claim in messy[CLAIMS]}.values()
    schema = ", ".join(" ".join(field) for field in extract_df.dtypes)
    assert_same_table(
        extract_df.toArrow(),
        make_arrow_table(
            schema, [build_expected_row(claim) for claim in distinct_claims]
        ),
    )
    assert Path(tmp_path, "claims_extract", "_SUCCESS").exists()
