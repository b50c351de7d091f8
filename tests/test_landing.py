"""Tests for ingesting CSV feeds into Bronze. All file contents are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from copaylake.operators.profile import profile_columns, profile_tables
from copaylake.plans.bronze import ingest, ingest_available
from copaylake.quality.drift import detect_schema_drift
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import DRUGS, FEED_SCHEMAS, MEMBERS, PLANS, QUOTES
from copaylake.sources.stores import CatalogStore, FolderStore, read_feed
from tests.support.compare import assert_same_rows
from tests.support.feeds import collect_sorted_rows


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    return Landing(spark, str(tmp_path / "raw"))


@pytest.fixture
def deliver(landing, tmp_path):
    return lambda name, text: (tmp_path / "raw" / f"{name}.csv").write_bytes(
        text.encode()
    )


@pytest.fixture
def bronze(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "bronze"))


def test_ingest_preserves_values_but_converts_empty_strings_to_null(
    spark, messy_dir, landing, bronze
):
    source_dfs = {name: read_feed(spark, messy_dir, name) for name in FEED_SCHEMAS}
    landing.write_all(source_dfs)
    for name, loaded_df in ingest(landing, bronze).items():
        assert_same_rows(loaded_df, source_dfs[name].replace("", None))


def test_column_types_are_resolved_by_header_name(landing, deliver):
    deliver(DRUGS, 'tier,note,ndc\r\n2,"a,\r\nb",00001\r\n')
    drugs = landing.read(DRUGS)
    assert drugs.dtypes == [("tier", "int"), ("note", "string"), ("ndc", "string")]
    assert collect_sorted_rows(drugs) == [(2, "a,\r\nb", "00001")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_values_are_preserved_with_any_line_ending(
    landing, deliver, line_end
):
    deliver(
        DRUGS,
        line_end.join(
            ['note,"tier"', '"a\r\nb",1', '"c\nd\re",2', "plain,", '"\r\n","4"', ""]
        ),
    )
    assert collect_sorted_rows(landing.read(DRUGS)) == [
        ("\r\n", 4),
        ("a\r\nb", 1),
        ("c\nd\re", 2),
        ("plain", None),
    ]


def test_large_unsplittable_file_logs_warning(landing, deliver, caplog, monkeypatch):
    deliver(PLANS, "plan_sk\n" + "1\n" * 100)
    landing.read(PLANS)
    assert "can't be split" not in caplog.text
    monkeypatch.setattr("copaylake.sources.landing._LARGE_FILE_BYTES", 100)
    landing.read(PLANS)
    assert "can't be split" in caplog.text


def test_infer_types_overrides_declared_schema(spark, landing, deliver):
    deliver(PLANS, "plan_sk,plan_id\n1,P1\n")
    assert landing.read(PLANS).dtypes[0] == ("plan_sk", "bigint")
    assert Landing(spark, landing.root, infer_types=True).read(PLANS).dtypes[0] == (
        "plan_sk",
        "int",
    )


def test_file_is_split_into_partitions_when_multiline_is_disabled(
    spark, landing, deliver, configure
):
    deliver(PLANS, "plan_sk\n" + "".join(f"{i}\n" for i in range(1000)))
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    plans = Landing(spark, landing.root, multi_line=False).read(PLANS)
    assert plans.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(plans) == [(i,) for i in range(1000)]


def test_ingest_fails_on_malformed_value(landing, deliver, bronze):
    deliver(PLANS, "plan_sk,plan_id\nfirst,P1\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        ingest(landing, bronze, [PLANS])


def test_ingest_fails_on_missing_feed_before_writing(landing, deliver, bronze):
    deliver(PLANS, "plan_sk\n1\n")
    with pytest.raises(FileNotFoundError, match=f"{DRUGS}.csv"):
        ingest(landing, bronze, [PLANS, DRUGS])
    assert not bronze.exists(PLANS)


def test_ingest_available_skips_missing_feed(landing, deliver, bronze, caplog):
    deliver(PLANS, 'plan_sk,plan_name\n1,"two\nlines"\n1,"two\nlines"\n')
    report = ingest_available(landing, bronze, [PLANS, DRUGS])
    assert collect_sorted_rows(report) == [
        (DRUGS, "skipped", None, None),
        (PLANS, "loaded", "raw", 2),
    ]
    assert f"{DRUGS}.csv" in caplog.text


def test_selects_first_existing_landing_directory(spark, landing, tmp_path):
    missing_dirs = [str(tmp_path / "north"), str(tmp_path / "south")]
    assert (
        Landing.first_existing(spark, [*missing_dirs, landing.root, str(tmp_path)]).root
        == landing.root
    )
    with pytest.raises(FileNotFoundError, match="north.*south"):
        Landing.first_existing(spark, missing_dirs)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_reingesting_overwrites_catalog_tables(spark, landing, deliver, table_format):
    bronze = CatalogStore(
        spark, f"spark_catalog.landed_as_{table_format}", table_format
    )
    deliver(PLANS, "plan_sk\n7\n")
    ingest(landing, bronze, [PLANS])
    deliver(PLANS, "plan_sk,plan_id\n1,P1\n1,\n")
    assert collect_sorted_rows(profile_tables(ingest(landing, bronze, [PLANS]))) == [
        (PLANS, 2, 2, 1, 1)
    ]
    assert all(
        path.endswith(table_format)
        for path in spark.table(bronze.address(PLANS)).inputFiles()
    )


def test_profile_counts_code_points(landing, deliver):
    deliver(DRUGS, "tier,sold.as\n1,é😀\n,\n")
    profile = profile_columns({DRUGS: landing.read(DRUGS)}).drop("table_name")
    assert collect_sorted_rows(profile) == [
        ("sold.as", "string", 2, 1, 2),
        ("tier", "int", 2, 1, None),
    ]


def test_infers_narrowest_type_that_fits_all_values(landing, deliver):
    columns = {
        "int": ["2147483647", "-2147483648"],
        "bigint": ["1", "2147483648"],
        "double": ["1", "1.5E3"],
        "double_by_size": ["1", "99999999999999999999"],
        "date": ["2024-02-29", ""],
        "timestamp": ["2024-02-29", "2024-02-29T00:00:00Z"],
        "string_of_codes": ["00001-0001-01", "2024-1-1"],
        "string_of_no_date": ["2024-02-29", "2025-02-29"],
        "string_of_mixed": ["2024", "2024-02-29"],
        "string_of_suffix": ["1", "1d"],
        "string_of_nothing": ["", ""],
    }
    deliver(
        MEMBERS,
        "".join(
            ",".join(row) + "\n"
            for row in [columns, *zip(*columns.values(), strict=True)]
        ),
    )
    inferred_types = dict(
        collect_sorted_rows(
            detect_schema_drift(landing, [MEMBERS]), "column_name", "inferred_type"
        )
    )
    assert inferred_types == {name: name.split("_")[0] for name in columns}


def test_detects_schema_drift_in_last_row_of_large_feed(landing, deliver):
    deliver(
        QUOTES,
        "requested_quantity,price_quote,extra\n" + "30,1.5,x\n" * 5000 + "many,2.0,x\n",
    )
    assert collect_sorted_rows(
        detect_schema_drift(landing, [QUOTES]).drop("table_name")
    ) == [
        ("extra", None, "string", True),
        ("price_quote", "double", "double", False),
        ("requested_quantity", "int", "string", True),
    ]
