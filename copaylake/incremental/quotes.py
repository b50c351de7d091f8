"""Incrementally maintained table of the latest quote per transaction."""

from pyspark.sql import DataFrame, SparkSession

from copaylake.silver.entities import current_quotes
from copaylake.sources.bucketed import BucketedTable
from copaylake.sources.schemas import FEED_SCHEMAS, QUOTES, get_declared_columns


class CurrentQuotes:
    """A persisted table with the latest quote per transaction, updated as quotes arrive.

    The latest quote is chosen by event time, not arrival time, so merges are idempotent, order-independent
    and safe to retry if interrupted. The table is merge-on-read: a merge appends the batch's latest quotes
    without reading existing data, and reads deduplicate them per bucket.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BucketedTable(spark, path, FEED_SCHEMAS[QUOTES], "transaction_id")

    def merge(self, quotes: DataFrame) -> None:
        """Upsert new and repriced transactions, dropping quotes without a transaction ID."""
        self._table.append(current_quotes(quotes.select(get_declared_columns(QUOTES))))

    def read(self) -> DataFrame:
        return current_quotes(self._table.read())
