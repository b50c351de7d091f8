"""Daily quote KPIs, refreshed only for dates affected by new or late-arriving quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.times import utc_date
from copaylake.gold.tallies import (
    PARTIAL_AGG_SCHEMA,
    merge_partial_aggs,
    mean_price_from_partials,
    partial_quote_aggs,
)
from copaylake.sources import filesystem
from copaylake.sources.history import DailyTable, HistoryTable, collect_days

_GROUP_KEYS = ["quote_date", "patient_plan_type"]
_GROUP_SCHEMA = "quote_date date, patient_plan_type string"
_METRICS_SCHEMA = "quote_cnt bigint, txn_cnt bigint, high_cost_cnt bigint, pa_required_cnt bigint, avg_price_quote double"


class DailyQuoteKpis:
    """A persisted Gold table with one row per UTC date and plan type.

    Distinct transaction counts aren't additive across batches, so each batch is also stored as partial
    aggregates by date, plan type and transaction. Affected dates are recomputed from those.
    """

    def __init__(self, spark: SparkSession, path: str):
        partial_schema = f"{_GROUP_SCHEMA}, transaction_id string, {PARTIAL_AGG_SCHEMA}"
        date_col = F.col("quote_date")
        self._deliveries = HistoryTable(
            spark, filesystem.join(path, "deliveries"), partial_schema, date_col
        )
        self._days = DailyTable(
            spark,
            filesystem.join(path, "days"),
            f"{_GROUP_SCHEMA}, {_METRICS_SCHEMA}",
            date_col,
        )

    def apply(self, quotes: DataFrame, batch_id: str) -> DataFrame:
        """Ingest a batch and return the KPI rows for the affected dates.

        Quotes are not deduplicated, so a replayed batch is detected only by its ``batch_id``.
        """
        dated_quotes = quotes.withColumn(
            "quote_date", utc_date("response_timestamp_utc")
        )
        self._deliveries.append(
            dated_quotes.groupBy(*_GROUP_KEYS, "transaction_id").agg(
                *partial_quote_aggs()
            ),
            batch_id,
        )
        affected_dates = collect_days(dated_quotes, F.col("quote_date"))
        grouped = self._deliveries.read(affected_dates).groupBy(_GROUP_KEYS)
        totals = grouped.agg(
            F.count_distinct("transaction_id").alias("txn_cnt"), *merge_partial_aggs()
        )
        self._days.overwrite(totals.select("*", mean_price_from_partials()))
        return self._days.read(affected_dates)

    def read(self) -> DataFrame:
        return self._days.read()
