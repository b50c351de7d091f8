"""Streaming jobs for the quotes feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date
from copaylake.gold.tallies import (
    PARTIAL_AGG_SCHEMA,
    mean_price_from_partials,
    partial_quote_aggs,
)
from copaylake.operators.rows import create_empty_df
from copaylake.silver.quotes import QUOTES_SILVER, enrich_quotes
from copaylake.sources.history import HistoryTable
from copaylake.sources.schemas import DRUGS, FEED_SCHEMAS, PLANS, QUOTES
from copaylake.sources.stores import read_feeds
from copaylake.streaming.job import StreamJob
from copaylake.streaming.totals import DailyTotals

_TIMESTAMP_COL = "response_timestamp_utc"


class SilverQuotes(StreamJob):
    """Appends incoming quotes to Silver using the same transformation as the batch job.

    The job is stateless, and Spark's file sink commits each micro-batch exactly once. The plan and
    drug files are listed at startup, so restart the job after reloading those dimensions.
    """

    feeds = (QUOTES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        plans: DataFrame,
        drugs: DataFrame,
    ):
        super().__init__(spark, folder)
        self._dimensions = (plans, drugs)

    def sink(self, quotes: DataFrame) -> DataStreamWriter:
        enriched = enrich_quotes(quotes, *self._dimensions)
        return enriched.writeStream.format("parquet").option(
            "path", self.path(QUOTES_SILVER)
        )

    def result(self) -> DataFrame:
        schema = enrich_quotes(
            create_empty_df(self.spark, FEED_SCHEMAS[QUOTES]), *self._dimensions
        ).schema
        return self.spark.read.schema(schema).parquet(self.path(QUOTES_SILVER))


class HourlyQuoteKpis(StreamJob):
    """Maintains KPIs of deduplicated quotes per UTC hour and plan type. Late quotes update their window."""

    feeds = (QUOTES,)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        group_schema = "window_start timestamp, patient_plan_type string"
        self._quotes = HistoryTable(
            spark, self.path("quotes"), FEED_SCHEMAS[QUOTES], utc_date(_TIMESTAMP_COL)
        )
        self._hours = DailyTotals(
            spark,
            self.path("hours"),
            group_schema,
            PARTIAL_AGG_SCHEMA,
            utc_date("window_start"),
            _with_mean_price,
        )

    def sink(self, quotes: DataFrame) -> DataStreamWriter:
        return quotes.filter(not_null(_TIMESTAMP_COL)).writeStream.foreachBatch(
            self.process
        )

    def process(self, quotes: DataFrame, batch_id: int) -> None:
        new_quotes = self._quotes.append_unseen(
            quotes, batch_id, identity=quotes.columns
        )
        hourly_groups = new_quotes.groupBy(
            F.window(_TIMESTAMP_COL, "1 hour").start.alias("window_start"),
            "patient_plan_type",
        )
        self._hours.add(hourly_groups.agg(*partial_quote_aggs()), batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


def _with_mean_price(tallies: DataFrame) -> DataFrame:
    return tallies.select("*", mean_price_from_partials()).drop(
        "priced_cnt", "price_cents"
    )


def stream_silver_price_quote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available quotes into the Silver table and return it."""
    return SilverQuotes(
        spark, output_dir, *read_feeds(spark, data_dir, PLANS, DRUGS)
    ).catch_up(data_dir)


def stream_hourly_quote_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available quotes and return the hourly KPIs per plan type."""
    return HourlyQuoteKpis(spark, output_dir).catch_up(data_dir)
