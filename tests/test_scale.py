"""Query plan tests for large, skewed tables where one key accounts for a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from copaylake.claims.follow_up import get_filled_drugs
from copaylake.gold.generic_switches import flag_generic_switches
from copaylake.gold.offers import compare_offers
from copaylake.gold.savings import savings_detail
from copaylake.operations import transactions
from copaylake.operators import joins
from copaylake.operators.joins import crowded_keys, left_join_many, skew_join
from copaylake.operators.rows import repartition_and_deduplicate, stack
from copaylake.plans.layer import build_layer
from copaylake.plans.silver import PRICING_SILVER
from copaylake.reports import REPORTS
from copaylake.silver.alternatives import join_silver_quotes
from copaylake.sources.bucketed import BucketedTable
from copaylake.sources.schemas import QUOTES, REQUESTS
from copaylake.sources.stores import CatalogStore, FolderStore, read_feeds
from copaylake.sql import load_query
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.feeds import collect_sorted_rows, table
from tests.support.plans import get_explain_output, get_final_plan

_ROW_COUNT = 60_000


@pytest.fixture
def nothing_is_small(configure):
    """Disable automatic broadcast joins and lower the AQE skew threshold to 16 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 on a third of the rows, some null keys, and about 40 rows per other key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 1000
    )
    return spark.range(_ROW_COUNT, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize("forced", ["true", "false"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_between_aggregations(
    nothing_is_small, configure, skewed, how, forced
):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": forced})
    key_counts = skewed.filter("key < 500").groupBy("key").count()
    joined = skew_join(skewed, key_counts, "key", how)
    assert_same_rows(joined, skewed.join(key_counts, "key", how))
    assert "skew=true" in get_final_plan(joined.groupBy("key").max())


def test_left_join_splits_right_side_hot_key(
    spark, nothing_is_small, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_SIZE", 5000)
    left = spark.range(-5, 50).select(
        F.nullif("id", F.lit(7)).alias("key"), F.col("id").alias("label")
    )
    joined = left_join_many(left, skewed, "key")
    assert_same_rows(joined, left.join(skewed, "key", "left"))
    # Skew is measured in bytes, so aggregate the payload column to keep it from being pruned.
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("payload")
    )
    assert (
        max(partition.rows for partition in partition_stats.collect()) < _ROW_COUNT / 6
    )


def test_fan_out_join_parallelizes_single_partition_input(spark):
    left = spark.range(10 * _ROW_COUNT, numPartitions=1).selectExpr(
        "id AS key", "xxhash64(id) AS payload"
    )
    joined = left_join_many(
        left, spark.range(1000).selectExpr("id % 100 AS key"), "key"
    )
    assert (
        len(
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("payload"))
            .collect()
        )
        > 1
    )


def test_lookup_and_group_by_do_not_shuffle_bucketed_table(
    nothing_is_small, spark, skewed, tmp_path
):
    bucketed = BucketedTable(spark, str(tmp_path), "key bigint, payload bigint", "key")
    bucketed.append(skewed.filter("payload < 0"))
    bucketed.append(skewed.filter("payload >= 0"))
    lookup_keys = spark.range(-300, 600, 3).toDF("key")
    matched = bucketed.look_up(lookup_keys.union(lookup_keys))
    assert_same_rows(matched, skewed.join(lookup_keys, "key", "semi"))
    assert (
        "Bucketed: true" in get_explain_output(matched)
        and "Exchange" not in get_explain_output(matched).partition("FileScan")[0]
    )
    assert "Exchange" not in get_explain_output(bucketed.read().groupBy("key").max())


def test_bucketed_silver_is_joined_without_a_shuffle(
    spark, nothing_is_small, small_dir
):
    silver = CatalogStore(spark, "bucketed_silver", buckets=4)
    quotes, alternatives = build_layer(
        PRICING_SILVER, FolderStore(spark, small_dir), silver
    ).values()
    detail = savings_detail(quotes, alternatives)
    assert "Exchange" not in get_explain_output(detail)
    assert "Exchange" not in get_explain_output(compare_offers(quotes, alternatives))
    assert "Exchange" not in get_explain_output(
        flag_generic_switches(quotes, alternatives)
    )
    assert "Exchange" not in get_explain_output(
        join_silver_quotes(alternatives, quotes)
    )
    assert_matches_sql(detail, load_query("alt_savings_detail"), small_dir)


def test_detects_only_skewed_keys(skewed):
    assert collect_sorted_rows(crowded_keys(skewed, "key")) == [(0,)]
    assert crowded_keys(skewed.filter("key IS DISTINCT FROM 0"), "key") is None


def test_compare_offers_avoids_pairwise_join_for_skewed_transaction(spark):
    prices = spark.range(_ROW_COUNT).select(
        F.lit("t").alias("transaction_id"), (F.col("id") / 4).alias("price_quote")
    )
    compared = compare_offers(
        prices, prices.withColumnRenamed("price_quote", "alt_price_quote")
    )
    totals = compared.agg(F.count("*"), F.sum("offer_cnt"), F.sum("cheaper_cnt"))
    assert collect_sorted_rows(totals) == [
        (_ROW_COUNT, _ROW_COUNT**2, _ROW_COUNT * (_ROW_COUNT - 1) // 2)
    ]


def test_left_join_with_skewed_offers_keeps_unmatched_quotes(spark):
    quotes = table(
        spark,
        "transaction_id string, price_quote double",
        [("t", 100.0), ("u", 1.0), (None, 1.0)],
    )
    offers = spark.range(_ROW_COUNT).selectExpr(
        "'t' AS transaction_id", "id / 4 AS alt_price_quote"
    )
    totals = (
        compare_offers(quotes, offers, how="left")
        .groupBy("transaction_id")
        .sum("offer_cnt", "cheaper_cnt")
    )
    assert collect_sorted_rows(totals) == [
        (None, None, None),
        ("t", _ROW_COUNT, 400),
        ("u", None, None),
    ]


def test_get_filled_drugs_avoids_offer_member_fan_out_for_skewed_transaction(spark):
    members = spark.range(_ROW_COUNT).selectExpr(
        "'t' AS transaction_id", "'d' AS ndc", "id AS member_sk"
    )
    offers = members.selectExpr(
        "transaction_id", "ndc", "member_sk AS alt_row_id", "0 AS quote_day"
    )
    paid_exprs = [
        "'PAID' AS claim_status",
        "'N' AS reversal_flag",
        "timestamp_seconds(0) AS fill_date_utc",
    ]
    claims = members.selectExpr(
        "member_sk AS claim_id", "member_sk", "ndc", *paid_exprs
    )
    assert collect_sorted_rows(get_filled_drugs(offers, members, claims)) == [
        ("t", "d", True)
    ]


@pytest.mark.parametrize("row_cnt", [_ROW_COUNT // 4, _ROW_COUNT])
@pytest.mark.parametrize("copy_cnt", [2, _ROW_COUNT])
def test_deduplicated_partition_size_stays_bounded_as_table_grows(
    spark, row_cnt, copy_cnt
):
    number = F.when(F.col("id") < row_cnt, F.col("id"))
    df = spark.range(row_cnt + copy_cnt, numPartitions=8).select(
        F.lit("t").alias("key"), number.alias("number")
    )
    deduplicated = repartition_and_deduplicate(df, size=1000)
    assert_same_rows(deduplicated, df.distinct())
    assert (
        max(
            size
            for _, size in deduplicated.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1200
    )
    has_map_side_aggregation = (
        "HashAggregate" in get_explain_output(deduplicated).rpartition("Exchange")[2]
    )
    assert has_map_side_aggregation == (copy_cnt > 1000)


def test_transaction_overview_splits_shuffle_partition_across_tasks(
    spark, configure, empty_dir, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    feed = spark.range(10 * _ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id DIV 3)) AS transaction_id",
        *(
            f"string(id) AS {name}"
            for name in ("alt_row_id", "pa_request_id", "audit_event_id")
        ),
        "double(id) AS alt_price_quote",
        "IF(id % 2 = 0, 'N', 'Y') AS success_flag",
    )
    duplicated = feed.union(feed.filter(F.col("alt_price_quote") < _ROW_COUNT))
    union_inputs = []
    monkeypatch.setattr(
        transactions,
        "stack",
        lambda tables: union_inputs.extend(tables) or stack(tables),
    )
    result = transactions.build_transaction_overview(
        *read_feeds(spark, empty_dir, REQUESTS, QUOTES),
        duplicated,
        duplicated,
        duplicated,
    )

    counts = result.groupBy(
        "alt_cnt", "pa_cnt", "event_cnt", "failed_event_cnt"
    ).count()
    assert collect_sorted_rows(counts) == [
        (2, 2, 2, 1, 200_000),
        (200_000, 200_000, 200_000, 100_000, 1),
    ]
    partition_counts = stack(union_inputs).groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in partition_counts.collect()) < 5 * _ROW_COUNT


@pytest.mark.parametrize(
    "name",
    [
        "alt_savings_summary",
        "formulary_rule_match",
        "generic_switch_flags",
        "generic_switch_rate_by_plan",
        "member_price_silver",
        "quote_abandonment_rates",
        "quote_claim_accuracy",
        "realized_generic_switch_rate",
        "silver_alt_enriched",
        "stream_alt_savings",
        "substitution_steps_to_generic",
    ],
)
def test_skew_handling_path_matches_reference_sql(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "CROWD_SIZE", 4)
    monkeypatch.setattr(joins, "HOT_SIZE", 6)
    assert_matches_sql(REPORTS[name](spark, messy_dir), load_query(name), messy_dir)


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "approx_price_percentiles",
            [{"patient_plan_type", "drug_ndc", "price_quote"}],
            "IsNotNull(price_quote)",
        ),
        (
            "top_savings_drugs",
            [
                {"transaction_id", "alt_price_quote"},
                {
                    "transaction_id",
                    "patient_plan_type",
                    "plan_id",
                    "drug_ndc",
                    "pharmacy_type",
                }
                | {
                    "requested_dosage",
                    "requested_quantity",
                    "price_quote",
                    "response_timestamp_utc",
                },
            ],
            "GreaterThanOrEqual(alt_price_quote,0.0)",
        ),
        (
            "audit_trail_gaps",
            [
                {"transaction_id"},
                {"transaction_id"},
                {"transaction_id", "event_timestamp_utc", "event_type"},
            ],
            "In(event_type, [RECEIVED,RESPONDED])",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, small_dir, name, columns, pushed
):
    plan = get_explain_output(REPORTS[name](spark, small_dir), "formatted")
    scanned_columns = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(scanned_columns, key=len) == columns
    assert pushed in plan


@pytest.mark.parametrize("name", ["top_savings_drugs", "audit_review_sample"])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_explain_output(REPORTS[name](spark, small_dir)),
    )
