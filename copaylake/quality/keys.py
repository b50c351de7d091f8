"""Key quality reports: null and duplicate keys, referential integrity and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.names import quoted
from copaylake.operators.rows import stack
from copaylake.silver.members import find_member_join_key
from copaylake.sources import schemas as feeds
from copaylake.sources.concurrency import for_each_table
from copaylake.sources.stores import FolderStore, read_feed

# The business key column of each feed.
BUSINESS_KEYS = {
    feeds.MEMBERS: "member_id",
    feeds.PLANS: "plan_id",
    feeds.DRUGS: "ndc",
    feeds.PHARMACIES: "pharmacy_id",
    feeds.PRESCRIBERS: "prescriber_id",
    feeds.REQUESTS: "transaction_id",
    feeds.QUOTES: "transaction_id",
    feeds.ALTERNATIVES: "alt_row_id",
    feeds.CLAIMS: "claim_id",
    feeds.RULES: "rule_id",
    feeds.PRIOR_AUTHS: "pa_request_id",
    feeds.AUDIT_EVENTS: "audit_event_id",
}

# Maps each (parent table, key) to the (child table, foreign key) pairs that reference it.
FOREIGN_KEYS = {
    (feeds.PLANS, "plan_id"): [(feeds.QUOTES, "plan_id"), (feeds.RULES, "plan_id")],
    (feeds.DRUGS, "ndc"): [
        (feeds.QUOTES, "drug_ndc"),
        (feeds.ALTERNATIVES, "alt_drug_ndc"),
        (feeds.CLAIMS, "ndc"),
    ],
    (feeds.MEMBERS, "member_sk"): [(feeds.CLAIMS, "member_sk")],
    (feeds.PHARMACIES, "pharmacy_sk"): [(feeds.CLAIMS, "pharmacy_sk")],
    (feeds.PRESCRIBERS, "prescriber_sk"): [(feeds.REQUESTS, "prescriber_sk")],
    (feeds.QUOTES, "transaction_id"): [
        (feeds.ALTERNATIVES, "transaction_id"),
        (feeds.PRIOR_AUTHS, "transaction_id"),
    ],
    (feeds.REQUESTS, "transaction_id"): [
        (feeds.QUOTES, "transaction_id"),
        (feeds.AUDIT_EVENTS, "transaction_id"),
    ],
}


def check_key_uniqueness(table_name: str, table: DataFrame, key: str) -> DataFrame:
    """Return one row counting a table's null keys, duplicate keys and keys with conflicting rows.

    Rows are compared within each key by a 64-bit hash, so only the key and three numbers are
    shuffled regardless of table width.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(
        f"{column}, {column} IS NULL" for column in map(quoted, table.columns)
    )
    key_stats = (
        table.selectExpr(f"{quoted(key)} AS key", f"xxhash64({hash_args}) AS row_hash")
        .groupBy("key")
        .agg(
            F.count("*").alias("rows"),
            (F.min("row_hash") != F.max("row_hash")).alias("differs"),
        )
    )
    has_key = F.col("key").isNotNull()
    return key_stats.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        _sum_or_zero(F.col("rows")).alias("row_cnt"),
        _sum_or_zero(F.when(~has_key, F.col("rows"))).alias("null_key_cnt"),
        F.count("key").alias("key_cnt"),
        F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_key_cnt"),
        F.count_if(has_key & F.col("differs")).alias("conflicting_key_cnt"),
    )


def count_orphan_keys(
    parent: str, parent_keys: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per child table counting its null keys and the keys missing from the parent.

    ``parent_keys`` and each child must have a single column. All are aggregated by key in one shuffle.
    """
    key_dfs = [parent_keys, *children.values()]
    tagged_keys = stack(
        df.toDF("key").withColumn("side", F.lit(index))
        for index, df in enumerate(key_dfs)
    )
    key_counts = tagged_keys.groupBy("key").agg(
        *(
            F.count_if(F.col("side") == index).alias(f"rows_{index}")
            for index in range(len(key_dfs))
        )
    )
    is_orphan = F.col("key").isNotNull() & (F.col("rows_0") == 0)

    def build_child_stats(child: str, row_cnt: Column) -> Column:
        return F.struct(
            F.lit(child).alias("child_table"),
            F.lit(children[child].columns[0]).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            _sum_or_zero(row_cnt).alias("row_cnt"),
            _sum_or_zero(F.when(F.col("key").isNull(), row_cnt)).alias("null_cnt"),
            _sum_or_zero(F.when(is_orphan, row_cnt)).alias("orphan_cnt"),
            F.count_if(is_orphan & (row_cnt > 0)).alias("orphan_key_cnt"),
        )

    child_stats = [
        build_child_stats(child, F.col(f"rows_{index}"))
        for index, child in enumerate(children, start=1)
    ]
    return key_counts.agg(F.array(*child_stats).alias("report")).select(
        F.inline("report")
    )


def measure_enrichment_fan_out(
    table_name: str, fact: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row with a fact table's member join key and the row counts that the join would produce."""
    join_key = find_member_join_key(fact, members)
    if join_key:
        member_counts = members.groupBy(join_key.column).agg(
            F.count("*").alias("members")
        )
        counts = (
            fact.groupBy(join_key.column)
            .count()
            .join(member_counts, join_key.column, "left")
        )
    else:
        counts = (
            fact.groupBy().count().withColumn("members", F.lit(None).cast("bigint"))
        )
    column, level = join_key or (None, None)
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).cast("string").alias("join_key"),
        F.lit(level).cast("string").alias("join_level"),
        _sum_or_zero(F.col("count")).alias("row_cnt"),
        _sum_or_zero(F.when(F.col("members") > 0, F.col("count"))).alias("matched_cnt"),
        _sum_or_zero(F.col("count") * F.coalesce("members", F.lit(1))).alias(
            "enriched_cnt"
        ),
    )


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's null, duplicate and conflicting keys, which can silently multiply rows downstream."""
    return stack(
        check_key_uniqueness(feed, read_feed(spark, data_dir, feed), key)
        for feed, key in BUSINESS_KEYS.items()
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each foreign key between the feeds."""

    def read_keys(feed: str, column: str) -> DataFrame:
        return read_feed(spark, data_dir, feed).select(column)

    return stack(
        count_orphan_keys(
            parent,
            read_keys(parent, key),
            {child: read_keys(child, fk) for child, fk in children},
        )
        for (parent, key), children in FOREIGN_KEYS.items()
    )


def member_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match counts and fan-out of member enrichment for each non-dimension feed."""
    facts = [feed for feed in feeds.FEED_SCHEMAS if not feed.startswith("dim_")]
    tables = for_each_table(
        spark, [feeds.MEMBERS, *facts], FolderStore(spark, data_dir).read
    )
    return stack(
        measure_enrichment_fan_out(feed, tables[feed], tables[feeds.MEMBERS])
        for feed in facts
    )
