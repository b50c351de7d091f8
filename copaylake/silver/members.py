"""Silver member dimension and member-enriched fact tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from copaylake.operators.joins import left_join_many
from copaylake.privacy.columns import deidentify
from copaylake.sources.schemas import ALTERNATIVES, CLAIMS, MEMBERS, PLANS, QUOTES
from copaylake.sources.stores import FolderStore, publish, read_feeds

# Maps each fact feed to its member-enriched Silver table.
MEMBER_SILVER = {
    QUOTES: "price_silver",
    ALTERNATIVES: "alt_silver",
    CLAIMS: "claims_silver",
}

# Candidate columns for joining a feed to members, most specific first.
_JOIN_KEY_CANDIDATES = {
    "member": (
        "member_id",
        "member_sk",
        "member_key",
        "member_unique_id",
        "member_unique_seq_nbr",
    ),
    "plan": ("plan_id", "plan_sk", "plan_key"),
}


class MemberJoinKey(NamedTuple):
    """A join key that matches a fact row to a single member or to all members of a plan."""

    column: str
    level: str


def find_member_join_key(fact: DataFrame, members: DataFrame) -> MemberJoinKey | None:
    """Return the most specific join key present in both tables, or None if there isn't one."""
    shared = set(fact.columns) & set(members.columns)
    keys = (
        MemberJoinKey(name, level)
        for level, names in _JOIN_KEY_CANDIDATES.items()
        for name in names
        if name in shared
    )
    return next(keys, None)


def require_member_join_key(fact: DataFrame, members: DataFrame) -> MemberJoinKey:
    join_key = find_member_join_key(fact, members)
    if join_key is None:
        raise ValueError(
            f"No key joins a fact with {fact.columns} to members with {members.columns}"
        )
    return join_key


def join_members(
    fact: DataFrame, members: DataFrame, join_key: MemberJoinKey
) -> DataFrame:
    """Left join a fact table to the de-identified members on ``join_key``.

    A plan-level key fans each fact row out to every member of its plan. Member columns whose
    names collide with fact columns are prefixed with ``member_``.
    """
    member_dim = deidentify(members, MEMBERS)
    colliding_columns = set(member_dim.columns) & set(fact.columns) - {join_key.column}
    member_dim = member_dim.withColumnsRenamed(
        {column: f"member_{column}" for column in colliding_columns}
    )
    return left_join_many(fact, member_dim, join_key.column)


def enrich_claims(claims: DataFrame, members: DataFrame, plans: DataFrame) -> DataFrame:
    """Enrich each claim with attributes of its member and the plan it was billed to."""
    claims = deidentify(claims, CLAIMS)
    member_columns = ["gender", "age_band", "segment", "risk_score", "region_code"]
    plan_columns = ["plan_id", "plan_type", "metal_tier"]
    return (
        claims.join(
            deidentify(members, MEMBERS).select("member_sk", *member_columns),
            "member_sk",
            "left",
        )
        .join(plans.select("plan_sk", *plan_columns), "plan_sk", "left")
        .select(*claims.columns, *member_columns, *plan_columns)
    )


def silver_member(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver member table, dropping PII columns."""
    members = FolderStore(spark, data_dir).read(MEMBERS)
    return publish("dim_member_silver", deidentify(members, MEMBERS), output_dir)


def member_price_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver table of member-enriched quotes, joined on the most specific shared key."""
    bronze = FolderStore(spark, data_dir)
    quotes = deidentify(bronze.read(QUOTES), QUOTES)
    members = bronze.read(MEMBERS)
    enriched = join_members(quotes, members, require_member_join_key(quotes, members))
    return publish(MEMBER_SILVER[QUOTES], enriched, output_dir)


def silver_claims_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver table of claims enriched with member and plan attributes."""
    claims = enrich_claims(*read_feeds(spark, data_dir, CLAIMS, MEMBERS, PLANS))
    return publish("claims_enriched_silver", claims, output_dir)
