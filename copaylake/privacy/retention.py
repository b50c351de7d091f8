"""Purge people whose coverage has ended from every table that references them or their transactions.

Purging one table removes the keys needed to identify expired rows in the others, so the retained rows
of all tables are staged before any table is overwritten. An interrupted purge resumes from its staged
data. Neither the deleted rows nor their keys are ever written to the lake.
"""

import logging
import string
import uuid
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.functions.flags import null_as_false
from copaylake.operators.joins import skew_join
from copaylake.operators.rows import stack
from copaylake.privacy.identity import resolve_identities
from copaylake.sources import filesystem
from copaylake.sources.concurrency import for_each_table
from copaylake.sources.schemas import (
    ALTERNATIVES,
    AUDIT_EVENTS,
    CLAIMS,
    MEMBERS,
    PRIOR_AUTHS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.scratch import materialize, short_lived_scratch
from copaylake.sources.stores import FolderStore

log = logging.getLogger(__name__)

PURGED_TABLES = (
    MEMBERS,
    REQUESTS,
    QUOTES,
    ALTERNATIVES,
    CLAIMS,
    PRIOR_AUTHS,
    AUDIT_EVENTS,
)

_STAGING_PREFIX = "purge-staging-"
_REMOVED_COUNTS = "removed_counts"
_STAGED, _APPLIED = "_STAGED", "_APPLIED"


def expired_members(members: DataFrame, cut_off: date) -> DataFrame:
    """Return the ``member_sk``s of people whose enrolments all ended before ``cut_off``.

    A null end date means the enrolment is still active.
    """
    identities = resolve_identities(members)
    active_members = members.filter(
        ~null_as_false(F.col("enrollment_end_date") < F.lit(cut_off))
    )
    active_people = (
        identities.join(active_members, "member_sk", "semi")
        .select("person_sk")
        .distinct()
    )
    return skew_join(identities, active_people, "person_sk", "anti").select("member_sk")


def get_member_transactions(members: DataFrame, *requests: DataFrame) -> DataFrame:
    """Return the members' distinct transaction IDs, trimmed and lowercased, in a ``transaction`` column."""
    keys = stack(
        table.select("member_sk", _normalized_transaction_id().alias("transaction"))
        for table in requests
    )
    return (
        keys.filter("transaction != ''")
        .join(members, "member_sk", "semi")
        .select("transaction")
        .distinct()
    )


def get_retained_rows(
    rows: DataFrame, members: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Exclude rows that belong to ``members``. Only rows without a member key are matched by transaction ID."""

    def filter_by_transaction(df: DataFrame) -> DataFrame:
        if "transaction_id" not in rows.columns:
            return df
        return df.join(
            transactions,
            _normalized_transaction_id() == transactions["transaction"],
            "anti",
        )

    if "member_sk" not in rows.columns:
        return filter_by_transaction(rows)
    retained_member_rows = rows.filter("member_sk IS NOT NULL").join(
        members, "member_sk", "anti"
    )
    return filter_by_transaction(rows.filter("member_sk IS NULL")).unionByName(
        retained_member_rows
    )


def purge_expired(lake: FolderStore, cut_off: date) -> DataFrame:
    """Purge people whose coverage ended before ``cut_off`` from the lake and return row counts per table.

    ``kept_key_cnt`` is the number of distinct values remaining in a table's first column. Tables with no
    expired rows aren't rewritten. Rerunning resumes an interrupted purge; nothing else may use the tables
    until it completes.

    A run deletes only its own staging folder. One left by an interrupted run contains no purged rows but
    may contain people who expire later, so no further rows are purged until it is deleted manually.
    """
    spark, removed_counts = lake.spark, Counter()
    stale_folders = filesystem.glob(spark, lake.root, f"{_STAGING_PREFIX}*")
    for folder in stale_folders:
        stale_staging = FolderStore(spark, folder)
        if stale_staging.exists(_STAGED) and not stale_staging.exists(_APPLIED):
            removed_counts.update(_apply(stale_staging, lake))
        log.warning("%s was left by a stopped purge and should now be deleted", folder)

    staging = FolderStore(spark, lake.address(f"{_STAGING_PREFIX}{uuid.uuid4().hex}"))
    remove_staging = filesystem.make_folder(spark, staging.root)
    try:
        if _stage_purge(lake, staging, cut_off) and stale_folders:
            raise FileExistsError(
                f"Rows to erase may have copies in {', '.join(stale_folders)}; delete that first"
            )
    except BaseException:
        remove_staging()
        raise
    filesystem.touch(spark, staging.address(_STAGED))
    removed_counts.update(_apply(staging, lake))
    remove_staging()
    return stack(
        _build_purge_report(name, lake.read(name), removed_counts[name])
        for name in PURGED_TABLES
    )


def _normalized_transaction_id() -> Column:
    return F.translate(
        F.trim("transaction_id"), string.ascii_uppercase, string.ascii_lowercase
    )


@short_lived_scratch()
def _stage_purge(lake: FolderStore, staging: FolderStore, cut_off: date) -> bool:
    """Stage each table's retained rows and removed row count. Return whether there are any rows to purge."""
    tables = for_each_table(lake.spark, PURGED_TABLES, lake.read)
    members = materialize(expired_members(tables[MEMBERS], cut_off), "expired-members")
    transactions = materialize(
        get_member_transactions(members, tables[REQUESTS], tables[PRIOR_AUTHS]),
        "expired-transactions",
    )

    def stage_table(name: str) -> int:
        return (
            tables[name].count()
            - staging.write(
                name, get_retained_rows(tables[name], members, transactions)
            ).count()
        )

    removed_counts = for_each_table(
        lake.spark, () if members.isEmpty() else PURGED_TABLES, stage_table
    )
    count_columns = (
        F.lit(removed_counts.get(name, 0)).cast("long").alias(name)
        for name in PURGED_TABLES
    )
    staging.write(
        _REMOVED_COUNTS, lake.spark.range(1, numPartitions=1).select(*count_columns)
    )
    return any(removed_counts.values())


def _apply(staging: FolderStore, lake: FolderStore) -> dict[str, int]:
    """Overwrite the affected tables with their staged versions and return the removed row count per table."""
    removed_counts = staging.read(_REMOVED_COUNTS).first().asDict()

    def overwrite_table(name: str) -> None:
        staging.read(name).write.parquet(lake.locate(name), mode="overwrite")
        log.info("Erased %d rows of %s", removed_counts[name], name)

    for_each_table(
        lake.spark,
        [name for name in PURGED_TABLES if removed_counts[name]],
        overwrite_table,
    )
    filesystem.touch(lake.spark, staging.address(_APPLIED))
    return removed_counts


def _build_purge_report(name: str, kept: DataFrame, removed_cnt: int) -> DataFrame:
    return kept.agg(
        F.lit(name).alias("table_name"),
        F.lit(removed_cnt).cast("long").alias("removed_cnt"),
        F.count("*").alias("kept_cnt"),
        F.count_distinct(kept[0]).alias("kept_key_cnt"),
    )
