"""Measure the re-identification risk that remains after direct identifiers are removed.

Quasi-identifiers that are harmless alone can identify a person in combination (Sweeney, k-anonymity, 2002).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.privacy.identity import resolve_identities
from copaylake.sources.schemas import MEMBERS
from copaylake.sources.stores import read_feed

# All attributes retained in Silver, ordered from easiest to hardest for an outsider to obtain.
QUASI_IDENTIFIERS = (
    "gender",
    "age_band",
    "region_code",
    "segment",
    "coverage_type",
    "is_active",
    "plan_id",
    "enrollment_start_date",
    "enrollment_end_date",
    "risk_score",
)
# Common small-cell suppression threshold in health statistics: groups with fewer people are not published.
MIN_GROUP_SIZE = 11


def measure_k_anonymity(
    enrollments: DataFrame,
    attributes: Sequence[str] = QUASI_IDENTIFIERS,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute k-anonymity metrics for each prefix of ``attributes`` (the first, the first two and so on).

    Group size counts distinct ``person_sk`` values, since multiple rows for one person add no anonymity.
    ``unique_cnt`` counts rows in single-person groups, and ``exposed_cnt`` counts rows in groups smaller
    than ``min_group_size``. Null is grouped like any other value. Use the result to decide which columns
    to generalize or suppress before a release.
    """
    known_cnt = len(attributes) - F.bit_count(F.grouping_id())
    groups = enrollments.rollup(*attributes).agg(
        known_cnt.alias("known_cnt"),
        F.count_distinct("person_sk").alias("size"),
        F.count("*").alias("rows"),
    )
    group_size, row_cnt = F.col("size"), F.col("rows")
    return (
        groups.filter("known_cnt > 0")
        .groupBy(
            F.array_join(F.slice(F.lit(list(attributes)), 1, "known_cnt"), ", ").alias(
                "known_attributes"
            )
        )
        .agg(
            F.count("*").alias("group_cnt"),
            F.min(group_size).alias("smallest_group"),
            F.sum(row_cnt).alias("row_cnt"),
            F.sum(F.when(group_size == 1, row_cnt).otherwise(0)).alias("unique_cnt"),
            F.sum(F.when(group_size < min_group_size, row_cnt).otherwise(0)).alias(
                "exposed_cnt"
            ),
        )
        .withColumn("exposed_share", F.col("exposed_cnt") / F.col("row_cnt"))
    )


def member_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure member re-identification risk from the quasi-identifiers retained in Silver."""
    members = read_feed(spark, data_dir, MEMBERS)
    return measure_k_anonymity(members.join(resolve_identities(members), "member_sk"))
