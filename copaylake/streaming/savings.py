"""Potential savings, computed by joining the quote and alternative streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from copaylake.functions.flags import not_null
from copaylake.functions.money import to_cents, from_cents
from copaylake.functions.times import utc_date
from copaylake.gold.offers import compare_offers
from copaylake.operators.joins import null_safe_join
from copaylake.operators.rows import stack
from copaylake.sources.bucketed import BucketedTable
from copaylake.sources.schemas import ALTERNATIVES, QUOTES
from copaylake.sources.scratch import materialize, short_lived_scratch
from copaylake.streaming.job import StreamJob
from copaylake.streaming.totals import DailyTotals

_TIMESTAMP_COL = "response_timestamp_utc"
_GROUP_KEYS = ["quote_date", "patient_plan_type"]
_GROUP_SCHEMA = "quote_date date, patient_plan_type string"
# Each row is a quote, or an alternative if quote_date is null. Duplicates share a row_id.
_PRICES_SCHEMA = f"transaction_id string, row_id string, price double, {_GROUP_SCHEMA}"
_SUMS_SCHEMA = "pair_cnt bigint, positive_savings_cases bigint, savings_cents double"


class DailySavings(StreamJob):
    """Maintains quote-alternative pair counts and savings per quote date and plan type.

    Either side may arrive first. Each micro-batch adds only new pairs: its new quotes joined to all
    alternatives, and previous quotes joined to its new alternatives. Alternatives have no timestamp,
    so the price history is bucketed by transaction. A single lookup finds both duplicates and join
    matches without shuffling that narrow table.
    """

    feeds = (QUOTES, ALTERNATIVES)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._prices = BucketedTable(
            spark, self.path("prices"), _PRICES_SCHEMA, "transaction_id"
        )
        self._days = DailyTotals(
            spark,
            self.path("days"),
            _GROUP_SCHEMA,
            _SUMS_SCHEMA,
            F.col("quote_date"),
            _with_savings_total,
        )

    def sink(self, quotes: DataFrame, alternatives: DataFrame) -> DataStreamWriter:
        # Quotes have no unique id, so hash the row. Include microseconds, as JSON truncates to milliseconds.
        row_hash = F.md5(F.to_json(F.struct("*", F.unix_micros(_TIMESTAMP_COL))))
        quote_prices = quotes.filter(not_null(_TIMESTAMP_COL)).select(
            "transaction_id",
            row_hash,
            "price_quote",
            utc_date(_TIMESTAMP_COL),
            "patient_plan_type",
        )
        alt_prices = alternatives.select(
            "transaction_id", "alt_row_id", "alt_price_quote", F.lit(None), F.lit(None)
        )
        prices = quote_prices.union(alt_prices).toDF(
            "transaction_id", "row_id", "price", *_GROUP_KEYS
        )
        return prices.filter(not_null("transaction_id")).writeStream.foreachBatch(
            self.process
        )

    @short_lived_scratch()
    def process(self, prices: DataFrame, batch_id: int) -> None:
        previous_prices = materialize(
            self._prices.look_up(prices, range(batch_id)), "partners"
        )
        dedup_keys = ["transaction_id", "row_id", "quote_date"]
        self._prices.append(
            null_safe_join(prices.distinct(), previous_prices, dedup_keys, "anti"),
            batch_id,
        )
        new_prices = self._prices.read(range(batch_id, batch_id + 1))

        comparisons = compare_offers(
            _quotes(new_prices),
            _select_alternatives(stack([new_prices, previous_prices])),
        )
        if batch_id > 0:
            comparisons = stack(
                [
                    comparisons,
                    compare_offers(
                        _quotes(previous_prices), _select_alternatives(new_prices)
                    ),
                ]
            )
        savings_cents = to_cents("price_quote") * F.col("cheaper_cnt") - F.col(
            "cheaper_cents"
        )
        increments = comparisons.groupBy(_GROUP_KEYS).agg(
            F.sum("offer_cnt").alias("pair_cnt"),
            F.sum("cheaper_cnt").alias("positive_savings_cases"),
            F.sum(savings_cents).alias("savings_cents"),
        )
        self._days.add(increments.fillna(0), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()


def _quotes(prices: DataFrame) -> DataFrame:
    return prices.filter("quote_date IS NOT NULL").selectExpr(
        "transaction_id", "price AS price_quote", *_GROUP_KEYS
    )


def _select_alternatives(prices: DataFrame) -> DataFrame:
    return prices.filter("quote_date IS NULL").selectExpr(
        "transaction_id", "price AS alt_price_quote"
    )


def _with_savings_total(days: DataFrame) -> DataFrame:
    return days.withColumn("positive_savings_total", from_cents("savings_cents")).drop(
        "savings_cents"
    )


def stream_alt_savings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available quotes and alternatives and return the daily potential savings."""
    return DailySavings(spark, output_dir).catch_up(data_dir)
