"""Tests for the data retention purge. All members and PII values are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pytest

from copaylake.privacy import retention
from copaylake.privacy.retention import PURGED_TABLES, purge_expired
from copaylake.sources.schemas import (
    ALTERNATIVES,
    AUDIT_EVENTS,
    CLAIMS,
    MEMBERS,
    PRIOR_AUTHS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.stores import FolderStore
from tests.support.compare import assert_same_rows
from tests.support.feeds import make_feed, collect_sorted_rows, write_feeds

_CUT_OFF = date(2025, 7, 1)
_ENDED = date(2025, 6, 30)

_PURGED_ROWS = {
    MEMBERS: [
        {
            "member_sk": 1,
            "ssn": "000-00-0001",
            "enrollment_end_date": _ENDED,
            "is_active": "Y",
        },
        {"member_sk": 2, "ssn": "000-00-0001", "enrollment_end_date": _ENDED},
    ],
    REQUESTS: [
        {"member_sk": 1, "transaction_id": "Tx-1"},
        {"member_sk": 1, "transaction_id": " "},
        {"member_sk": 1, "transaction_id": "tx-é"},
        {"member_sk": 2},
        {"transaction_id": "tx-2"},
    ],
    QUOTES: [{"transaction_id": " TX-1 "}] * 2,
    ALTERNATIVES: [],
    CLAIMS: [{"claim_id": "c1", "member_sk": 2}],
    PRIOR_AUTHS: [
        {"pa_request_id": "p1", "member_sk": 2, "transaction_id": "TX-2"},
        {"pa_request_id": "p2", "transaction_id": "tx-1"},
    ],
    AUDIT_EVENTS: [{"audit_event_id": "e1", "transaction_id": "tx-2"}],
}
_RETAINED_ROWS = {
    MEMBERS: [
        {"member_sk": 3, "email": "again@example.org", "enrollment_end_date": _ENDED},
        {"member_sk": 4, "email": "AGAIN@example.org"},
        {"member_sk": 5, "enrollment_end_date": _CUT_OFF},
    ],
    REQUESTS: [
        {"member_sk": 3, "transaction_id": "Tx-1"},
        {"member_sk": 99, "transaction_id": "tx-2"},
    ],
    QUOTES: [
        {"transaction_id": " "},
        {"transaction_id": None},
        {"transaction_id": "tx-É"},
    ],
    ALTERNATIVES: [{"alt_row_id": "a1", "transaction_id": "tx-3"}] * 2,
    CLAIMS: [{"claim_id": "c2"}, {"claim_id": "c3", "member_sk": 3}],
    PRIOR_AUTHS: [],
    AUDIT_EVENTS: [{"audit_event_id": "e2"}],
}
_EXPECTED_REPORT = [
    (AUDIT_EVENTS, 1, 1, 1),
    (MEMBERS, 2, 3, 3),
    (REQUESTS, 5, 2, 2),
    (CLAIMS, 1, 2, 2),
    (ALTERNATIVES, 0, 2, 1),
    (QUOTES, 2, 3, 2),
    (PRIOR_AUTHS, 2, 0, 0),
]


@pytest.fixture
def lake(spark, tmp_path):
    return FolderStore(
        spark,
        write_feeds(
            tmp_path,
            {name: _PURGED_ROWS[name] + _RETAINED_ROWS[name] for name in PURGED_TABLES},
        ),
    )


def _assert_purged(lake):
    for name in PURGED_TABLES:
        assert_same_rows(
            lake.read(name), make_feed(lake.spark, name, *_RETAINED_ROWS[name])
        )


def test_purge_is_idempotent_and_leaves_no_staging_files_or_pii_in_logs(lake, caplog):
    caplog.set_level(logging.INFO, "copaylake")
    paths_before = set(Path(lake.root).iterdir())
    assert (
        sorted(collect_sorted_rows(purge_expired(lake, _CUT_OFF))) == _EXPECTED_REPORT
    )
    _assert_purged(lake)
    assert set(collect_sorted_rows(purge_expired(lake, _CUT_OFF), "removed_cnt")) == {
        (0,)
    }
    assert set(Path(lake.root).iterdir()) == paths_before
    assert "000-00-0001" not in caplog.text and "tx-1" not in caplog.text.lower()


def test_purge_interrupted_during_overwrite_resumes_on_next_run(lake, monkeypatch):
    def truncate_requests_and_fail(_, store):
        make_feed(store.spark, REQUESTS).write.parquet(
            store.locate(REQUESTS), mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "_apply", truncate_requests_and_fail)
        purge_expired(lake, _CUT_OFF)
    assert (
        sorted(collect_sorted_rows(purge_expired(lake, _CUT_OFF))) == _EXPECTED_REPORT
    )

    with pytest.raises(FileExistsError, match="purge-staging-"):
        purge_expired(lake, date(2026, 1, 1))
    _assert_purged(lake)
