"""Tests for rerun, failure and restart behavior of the layer build jobs."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from copaylake.gold.savings import SAVINGS_DETAIL, SAVINGS_SUMMARY
from copaylake.plans.gold import GOLD, gold_catalog_build, gold_layer_build
from copaylake.plans.refresh import rebuild_lake, refresh
from copaylake.plans.silver import (
    PRICING_SILVER,
    SILVER,
    silver_catalog_build,
    silver_layer_build,
)
from copaylake.privacy.columns import find_pii_columns
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import (
    ALTERNATIVES,
    DRUGS,
    FEED_SCHEMAS,
    PLANS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.stores import CatalogStore, FolderStore, read_feed
from copaylake.sql import load_query
from tests.support.compare import assert_matches_sql
from tests.support.feeds import collect_sorted_rows


class FailingStore(FolderStore):
    """Store that simulates a failure after a partial write of the savings detail table."""

    def write(self, name, df):
        if name != SAVINGS_DETAIL:
            return super().write(name, df)
        super().write(name, df.limit(3))
        raise ConnectionError("the cluster went away")


@pytest.fixture
def lake(spark, tmp_path):
    return [
        FolderStore(spark, str(tmp_path / layer))
        for layer in ("bronze", "silver", "gold")
    ]


@pytest.fixture
def landing(spark, small_dir, tmp_path):
    landing = Landing(spark, str(tmp_path / "raw"))
    landing.write_all(
        {name: read_feed(spark, small_dir, name) for name in FEED_SCHEMAS}
    )
    return landing


def _get_file_mtimes(store: FolderStore) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*")}


def test_rebuild_lake_is_idempotent(landing, lake):
    first_report = collect_sorted_rows(rebuild_lake(landing, *lake))
    assert len(first_report) == len(FEED_SCHEMAS) + len(SILVER) + len(GOLD)
    assert collect_sorted_rows(rebuild_lake(landing, *lake)) == first_report

    bronze, silver, gold = lake
    assert find_pii_columns(bronze.read(REQUESTS)) == ["ip_address"]
    assert not any(find_pii_columns(silver.read(name)) for name in SILVER)
    assert not any(find_pii_columns(gold.read(name)) for name in GOLD)


def test_layer_failure_blocks_downstream_layers(spark, small_dir, landing, lake):
    landing.write(REQUESTS, read_feed(spark, small_dir, REQUESTS).drop("channel"))
    with pytest.raises(AnalysisException, match="channel"):
        rebuild_lake(landing, *lake)
    assert not Path(lake[2].root).exists()


def test_failed_refresh_resumes_and_new_run_rebuilds_all_tables(spark, small_dir, lake):
    bronze, (_, silver, gold) = FolderStore(spark, small_dir), lake
    with pytest.raises(ConnectionError):
        refresh(bronze, silver, FailingStore(spark, gold.root), "2026/04/01 02:00")
    mtimes_before = _get_file_mtimes(silver)

    actions = dict(
        collect_sorted_rows(
            refresh(bronze, silver, gold, "2026/04/01 02:00"), "table_name", "action"
        )
    )
    assert [name for name, action in actions.items() if action == "built"] == [
        SAVINGS_DETAIL,
        SAVINGS_SUMMARY,
    ]
    assert _get_file_mtimes(silver) == mtimes_before
    for name in GOLD:
        assert_matches_sql(gold.read(name), load_query(name), small_dir)

    assert set(
        collect_sorted_rows(refresh(bronze, silver, gold, "2026/04/02 02:00"), "action")
    ) == {("built",)}


def test_gold_layer_build_reads_silver_without_modifying_it(spark, small_dir, lake):
    _, silver, gold = lake
    silver_layer_build(spark, small_dir, silver.root)
    mtimes_before = _get_file_mtimes(silver)
    assert_matches_sql(
        gold_layer_build(spark, silver.root, gold.root),
        load_query("gold_layer_build"),
        small_dir,
    )
    assert _get_file_mtimes(silver) == mtimes_before


def test_catalog_builds_read_upstream_schema_without_modifying_it(spark, messy_dir):
    bronze = CatalogStore.at(spark, None)
    silver = CatalogStore(spark, "named_silver")
    for name in (QUOTES, ALTERNATIVES, PLANS, DRUGS):
        bronze.register(name, FolderStore(spark, messy_dir).locate(name))
    result_df = silver_catalog_build(spark, bronze.schema, silver.schema)
    assert_matches_sql(result_df, load_query("silver_catalog_build"), messy_dir)

    files_before = [silver.read(name).inputFiles() for name in PRICING_SILVER]
    result_df = gold_catalog_build(spark, silver.schema, "named_gold", "orc")
    assert_matches_sql(result_df, load_query("gold_catalog_build"), messy_dir)
    assert [silver.read(name).inputFiles() for name in PRICING_SILVER] == files_before
