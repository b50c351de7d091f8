"""Build a tokenized claims extract for analysts and modelers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.times import utc_date
from copaylake.functions.tokens import Tokenizer
from copaylake.sources.schemas import CLAIMS, MEMBERS
from copaylake.sources.stores import publish, read_feeds


def tokenize_claims(claims: DataFrame, members: DataFrame, secret: bytes) -> DataFrame:
    """Deduplicate claims, tokenize the claim and member IDs, and generalize the fill date to its year.

    Tokens are deterministic for a given secret, so extracts from different runs can be joined.
    """
    tokenizer = Tokenizer(claims.sparkSession, secret)
    tokenized_members = members.select(
        "member_sk",
        tokenizer.token("member", F.col("member_id")).alias("member_token"),
        "gender",
        "age_band",
    )
    return (
        claims.distinct()
        .join(tokenized_members, "member_sk", "left")
        .select(
            tokenizer.token("claim", F.col("claim_id")).alias("claim_token"),
            "member_token",
            "gender",
            "age_band",
            "ndc",
            F.year(utc_date("fill_date_utc")).alias("fill_year"),
            "paid_amount",
            "member_oop_amount",
            "claim_status",
        )
    )


def write_claims_extract(
    spark: SparkSession, data_dir: str, secret: bytes, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table ``claims_extract`` with the tokenized claims."""
    claims, members = read_feeds(spark, data_dir, CLAIMS, MEMBERS)
    return publish(
        "claims_extract", tokenize_claims(claims, members, secret), output_dir
    )
