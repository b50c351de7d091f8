from copaylake.quality.quarantine import quote_quarantine, request_quarantine
from copaylake.silver.entities import request_time
from copaylake.sources.schemas import QUOTES, REQUESTS
from copaylake.sources.stores import FolderStore, read_feed
from tests.support.compare import assert_same_rows


def test_accepted_and_quarantined_quotes_reconcile_with_source(
    spark, messy_dir, tmp_path
):
    quote_quarantine(spark, messy_dir, str(tmp_path))
    store = FolderStore(spark, str(tmp_path))
    accepted_df = store.read(f"{QUOTES}_accepted")
    quarantined_df = store.read(f"{QUOTES}_quarantine")
    assert not accepted_df.isEmpty()
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")),
        read_feed(spark, messy_dir, QUOTES),
    )


def test_request_quarantine_parses_accepted_timestamps_and_preserves_all_rows(
    spark, messy_dir, tmp_path
):
    def with_parsed_timestamp(requests):
        return requests.withColumn("ts_request_utc", request_time(requests))

    request_quarantine(spark, messy_dir, str(tmp_path))
    store = FolderStore(spark, str(tmp_path))
    accepted_df = store.read(f"{REQUESTS}_accepted")
    quarantined_df = store.read(f"{REQUESTS}_quarantine")
    assert dict(accepted_df.dtypes)["ts_request_utc"] == "timestamp"
    assert accepted_df.filter("ts_request_utc IS NULL").isEmpty()
    assert_same_rows(
        accepted_df.union(with_parsed_timestamp(quarantined_df.drop("reasons"))),
        with_parsed_timestamp(read_feed(spark, messy_dir, REQUESTS)),
    )
