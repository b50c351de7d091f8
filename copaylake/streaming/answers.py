"""Match requests to their quotes to identify unanswered requests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from copaylake.functions.times import millis_between, add_seconds, time_bucket, utc_date
from copaylake.silver.entities import request_time
from copaylake.sources.history import (
    DailyTable,
    HistoryTable,
    day_partition_value,
    collect_days,
    expand_days,
)
from copaylake.sources.schemas import QUOTES, REQUESTS
from copaylake.streaming.job import StreamJob

# A quote matches a request if it follows within this many seconds.
RESPONSE_TIMEOUT_SECONDS = 300

_SLOT_SECONDS = 4 * RESPONSE_TIMEOUT_SECONDS
_CALLS_SCHEMA = "transaction_id string, time timestamp, is_quote boolean"
_OUTCOMES_SCHEMA = "transaction_id string, request_ts timestamp, response_ts timestamp, wait_ms bigint, outcome string"


class RequestOutcomes(StreamJob):
    """Tracks the first quote within the response timeout for each transaction and request timestamp.

    A request stays ``unanswered`` until a matching quote is ingested, however late it arrives.
    """

    feeds = (REQUESTS, QUOTES)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._calls = HistoryTable(
            spark, self.path("calls"), _CALLS_SCHEMA, utc_date("time")
        )
        self._outcomes = DailyTable(
            spark, self.path("outcomes"), _OUTCOMES_SCHEMA, utc_date("request_ts")
        )

    def sink(self, requests: DataFrame, quotes: DataFrame) -> DataStreamWriter:
        request_events = requests.select(
            "transaction_id", request_time(requests), F.lit(False)
        )
        quote_events = quotes.select(
            "transaction_id", "response_timestamp_utc", F.lit(True)
        )
        events = request_events.union(quote_events).toDF(
            "transaction_id", "time", "is_quote"
        )
        return events.dropna().writeStream.foreachBatch(self.process)

    def process(self, events: DataFrame, batch_id: int) -> None:
        self._calls.append(events.distinct(), batch_id)
        affected_days = collect_days(
            events, utc_date(_earliest_request_time()), utc_date("time")
        )
        outcomes = _outcomes(
            self._calls.read(expand_days(affected_days, before=0, after=1)).distinct()
        )
        self._outcomes.overwrite(
            outcomes.filter(day_partition_value(self._outcomes.day).isin(affected_days))
        )

    def result(self) -> DataFrame:
        return self._outcomes.read()


def _earliest_request_time() -> Column:
    """Return the earliest request timestamp whose outcome an event can affect."""
    return F.when(
        F.col("is_quote"), add_seconds("time", -RESPONSE_TIMEOUT_SECONDS)
    ).otherwise(F.col("time"))


def _outcomes(events: DataFrame) -> DataFrame:
    """Compute each request's outcome from deduplicated request and quote events.

    A window over each transaction's events in descending time order finds the next quote without a
    join. The window is also partitioned by time bucket to mitigate skew from hot transactions. A quote
    just after a bucket boundary is replicated into the previous bucket.
    """
    time_buckets = F.sequence(
        time_bucket(_earliest_request_time(), _SLOT_SECONDS),
        time_bucket("time", _SLOT_SECONDS),
    )
    lookahead_window = Window.partitionBy("transaction_id", "slot").orderBy(
        F.desc("time")
    )
    quote_ts = F.when(F.col("is_quote"), F.col("time"))
    response_ts = F.when(
        F.col("next_quote") <= add_seconds("time", RESPONSE_TIMEOUT_SECONDS),
        F.col("next_quote"),
    )
    return (
        events.withColumn("slot", F.explode(time_buckets))
        .withColumn("next_quote", F.min(quote_ts).over(lookahead_window))
        .filter(~F.col("is_quote"))
        .select(
            "transaction_id",
            F.col("time").alias("request_ts"),
            response_ts.alias("response_ts"),
            millis_between("time", response_ts).alias("wait_ms"),
            F.when(response_ts.isNull(), "unanswered")
            .otherwise("answered")
            .alias("outcome"),
        )
    )


def stream_request_quote_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available requests and quotes and return each request's outcome."""
    return RequestOutcomes(spark, output_dir).catch_up(data_dir)
