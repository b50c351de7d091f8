"""Ledger of paid claims that have not been reversed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import is_set
from copaylake.operators.rows import max_row_per_key
from copaylake.sources.bucketed import BucketedTable
from copaylake.sources.schemas import CLAIMS, FEED_SCHEMAS, get_declared_columns


class ClaimLedger:
    """A persisted table with the latest payment for each non-reversed claim.

    A reversal replaces the payment with a tombstone for the claim ID, which suppresses late or replayed
    payments. Merges are therefore idempotent and order-independent. The table is merge-on-read: a merge
    appends its own result without reading existing data, and reads reconcile the batches per bucket.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BucketedTable(
            spark, path, f"{FEED_SCHEMAS[CLAIMS]}, reversed boolean", "claim_id"
        )

    def merge(self, claims: DataFrame) -> None:
        """Upsert the batch's payments and delete the claims it reverses."""
        entries = claims.select(
            *get_declared_columns(CLAIMS), is_set("reversal_flag").alias("reversed")
        )
        self._table.append(
            _resolve_latest_entries(entries.filter("claim_status = 'PAID' OR reversed"))
        )

    def read(self) -> DataFrame:
        return (
            _resolve_latest_entries(self._table.read())
            .filter("NOT reversed")
            .drop("reversed")
        )


def _resolve_latest_entries(entries: DataFrame) -> DataFrame:
    latest = max_row_per_key(
        entries, "claim_id", "fill_date_utc", reversed=F.bool_or("reversed")
    )
    payment_cols = get_declared_columns(CLAIMS)[1:]
    return latest.withColumns(
        {column: F.when(~F.col("reversed"), F.col(column)) for column in payment_cols}
    )
