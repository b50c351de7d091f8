from datetime import date
from pathlib import Path

import pytest

from copaylake.cli import main
from copaylake.incremental.daily import DailyQuoteKpis
from copaylake.plans.gold import GOLD
from copaylake.reports import REPORTS
from copaylake.silver.quotes import QUOTES_SILVER
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import ALTERNATIVES, DRUGS, PLANS, QUOTES
from copaylake.sources.stores import FolderStore, read_feed
from copaylake.sql import load_query
from tests.support.compare import assert_matches_sql
from tests.support.feeds import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(command.split(), spark)
        return capsys.readouterr().out

    return run_command


def test_layers_can_be_folders_or_catalog_schemas(spark, run, small_dir, tmp_path):
    feeds = (QUOTES, ALTERNATIVES, PLANS, DRUGS)
    Landing(spark, f"{tmp_path}/sample").write_all(
        {name: read_feed(spark, small_dir, name) for name in feeds}
    )
    landing_args = f"--landing {tmp_path}/raw {tmp_path}/sample"

    assert "drug_sk" in run(f"drift {landing_args} --feeds {DRUGS}")
    assert "skipped" in run(
        f"ingest {landing_args} --bronze {tmp_path}/bronze --skip-missing"
    )
    run(
        f"silver --bronze {tmp_path}/bronze --silver catalog:cli_silver --without-requests"
    )
    assert "high_cost_flag" in run(
        f"preview {QUOTES_SILVER} --source catalog:cli_silver"
    )
    run(f"gold --silver catalog:cli_silver --gold {tmp_path}/gold")
    for name in GOLD:
        assert_matches_sql(
            FolderStore(spark, f"{tmp_path}/gold").read(name),
            load_query(name),
            tmp_path / "bronze",
        )


@pytest.mark.parametrize("name", ["avg_oop_by_plan", "pa_daily_backlog"])
def test_report_is_written_under_its_name(spark, run, small_dir, tmp_path, name):
    run(f"report {name} --data {small_dir} --output {tmp_path}")
    assert_matches_sql(
        FolderStore(spark, str(tmp_path)).read(name), load_query(name), small_dir
    )


def test_merge_is_idempotent(spark, run, small_dir, tmp_path):
    for _ in range(2):
        run(
            f"merge daily-kpis --folder {tmp_path} --delivery {small_dir}/{QUOTES}.parquet"
        )
    daily_kpis_df = DailyQuoteKpis(spark, str(tmp_path)).read()
    assert (
        daily_kpis_df.groupBy().sum("quote_cnt").first()[0]
        == read_feed(spark, small_dir, QUOTES).count()
    )


def test_stream_processes_available_data_and_stops(spark, run, small_dir, tmp_path):
    run(f"stream silver-quotes --inbox {small_dir} --folder {tmp_path}")
    silver_df = FolderStore(spark, str(tmp_path)).read(QUOTES_SILVER)
    assert_matches_sql(silver_df, load_query("silver_price_quote"), small_dir)


def test_extract_reads_secret_from_file_and_prints_nothing(run, small_dir, tmp_path):
    # Dummy secret used only by this test.
    (tmp_path / "secret").write_text("a made-up secret for the tests\n")
    assert (
        run(
            f"extract --data {small_dir} --output {tmp_path} --secret-file {tmp_path}/secret"
        )
        == ""
    )
    assert (tmp_path / "claims_extract" / "_SUCCESS").exists()


def test_report_accepts_options(spark, run, small_dir, tmp_path):
    run(
        f"report daily_quote_volume_forecast --data {small_dir} --output {tmp_path} --option start=2025-07-01"
    )
    forecast_df = FolderStore(spark, str(tmp_path)).read("daily_quote_volume_forecast")
    assert min(collect_sorted_rows(forecast_df, "forecast_date")) == (date(2025, 7, 1),)


def test_exports_merged_table_as_plain_parquet(spark, run, small_dir, tmp_path):
    export_command = (
        f"export current-quotes --folder {tmp_path}/table --output {tmp_path}"
    )
    with pytest.raises(FileNotFoundError):
        run(export_command)
    run(
        f"merge current-quotes --folder {tmp_path}/table --delivery {small_dir}/{QUOTES}.parquet"
    )
    run(export_command)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/current_quotes"),
        load_query("current_quotes"),
        small_dir,
    )


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in REPORTS if f"`{name}`" not in readme] == []
