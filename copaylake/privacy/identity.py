"""Identity resolution across member enrollments. Must run before PII columns are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.operators.graph import connected_components
from copaylake.operators.joins import skew_join
from copaylake.sources.schemas import MEMBERS
from copaylake.sources.stores import read_feed

LINKING_COLUMNS = ("member_id", "ssn", "email")


def resolve_identities(
    members: DataFrame, linking_columns: Sequence[str] = LINKING_COLUMNS
) -> DataFrame:
    """Map each member row to its person's lowest ``member_sk`` and enrollment count.

    Rows match if they share a value in the same linking column, ignoring case and surrounding spaces;
    blank values never match. Each connected component is one person. Rows that share a value are linked
    to the lowest ``member_sk`` among them rather than pairwise, so there is one edge per row and column.
    """
    normalized_values = F.array(
        *(F.lower(F.trim(column)) for column in linking_columns)
    )
    match_keys = members.select(
        "member_sk", F.posexplode(normalized_values).alias("kind", "value")
    ).filter("value != ''")
    representatives = match_keys.groupBy("kind", "value").agg(
        F.min("member_sk").alias("dst")
    )
    edges = skew_join(match_keys, representatives, ["kind", "value"]).withColumnRenamed(
        "member_sk", "src"
    )
    components = connected_components(edges).withColumnRenamed("node", "member_sk")
    return members.join(components, "member_sk", "left").select(
        "member_sk",
        F.coalesce("component", "member_sk").alias("person_sk"),
        F.coalesce("size", F.lit(1)).alias("enrolment_cnt"),
    )


def member_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the member rows that belong to the same person."""
    return resolve_identities(read_feed(spark, data_dir, MEMBERS))
