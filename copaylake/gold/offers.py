"""Additive metrics that compare each quote with the alternatives in its transaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.functions.money import to_cents
from copaylake.operators.joins import (
    crowded_keys,
    left_join_many,
    splittable_join,
    skew_join,
    split_by_keys,
)
from copaylake.operators.rows import stack
from copaylake.operators.running import build_cumulative_histogram
from copaylake.sources.scratch import materialize

_JOIN_KEY = "transaction_id"
_METRIC_COLUMNS = [
    "offer_cnt",
    "priced_cnt",
    "offer_cents",
    "cheaper_cnt",
    "cheaper_cents",
]
_PRICE_BUCKET_WIDTH = 50.0


def compare_offers(
    quotes: DataFrame,
    alternatives: DataFrame,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return the quote columns, the alternatives' ``by`` columns, and five additive metrics.

    Summed over a quote's rows, ``offer_cnt`` is its number of alternatives; ``priced_cnt`` and
    ``offer_cents`` are the count and sum of their prices; and ``cheaper_cnt`` and ``cheaper_cents``
    are the same for prices strictly below the quoted price. ``how="left"`` keeps quotes without
    alternatives. Null metrics contribute nothing to the sums.

    Transactions with few quotes or few alternatives are joined directly. Keys that are hot on both sides
    would produce quadratically many pairs, so their metrics come from running totals ordered by price.
    """
    offers = alternatives.select(
        "transaction_id",
        *by,
        "alt_price_quote",
        F.lit(1).cast("bigint").alias("offer_cnt"),
    )
    hot_offer_keys = crowded_keys(offers, _JOIN_KEY)
    hot_keys = (
        None
        if hot_offer_keys is None
        else crowded_keys(quotes.join(hot_offer_keys, _JOIN_KEY, "semi"), _JOIN_KEY)
    )
    branches, regular_quotes = [], quotes
    if hot_keys is not None:
        regular_quotes, hot_quotes = split_by_keys(quotes, hot_keys)
        offers, hot_offers = split_by_keys(offers, hot_keys)
        materialized = materialize(hot_quotes, "quotes"), materialize(
            hot_offers, "offers"
        )
        branches.append(_compare_by_running_totals(*materialized, by))
    if how == "left" and hot_offer_keys is not None:
        branches.append(
            _compare_pairwise(left_join_many(regular_quotes, offers, _JOIN_KEY))
        )
    else:
        branches.append(
            _compare_pairwise(splittable_join(regular_quotes, offers, _JOIN_KEY, how))
        )
    return stack(
        branch.select(*quotes.columns, *by, *_METRIC_COLUMNS) for branch in branches
    )


def _offer_metrics() -> dict[str, Column]:
    return {
        "offer_cnt": F.col("offer_cnt"),
        "priced_cnt": F.col("alt_price_quote").isNotNull().cast("bigint"),
        "offer_cents": to_cents("alt_price_quote"),
    }


def _compare_pairwise(pairs: DataFrame) -> DataFrame:
    is_cheaper = F.col("alt_price_quote") < F.col("price_quote")
    cheaper_metrics = {
        "cheaper_cnt": is_cheaper.cast("bigint"),
        "cheaper_cents": F.when(is_cheaper, to_cents("alt_price_quote")).otherwise(0.0),
    }
    return pairs.withColumns(_offer_metrics() | cheaper_metrics)


def _compare_by_running_totals(
    quotes: DataFrame, offers: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Sort null-priced quotes first and null-priced offers last, so neither yields a cheaper offer.
    quotes = quotes.withColumn("price", F.coalesce("price_quote", F.lit(float("-inf"))))
    offers = offers.withColumn(
        "price", F.coalesce("alt_price_quote", F.lit(float("inf")))
    )
    group_cols = ["transaction_id", *by]
    quoted_prices = skew_join(
        quotes.select("transaction_id", "price").distinct(),
        offers.select(group_cols).distinct(),
        "transaction_id",
    )
    histogram = build_cumulative_histogram(
        stack([offers, quoted_prices]),
        group_cols,
        "price",
        _PRICE_BUCKET_WIDTH,
        **_offer_metrics(),
    )
    metrics = histogram.select(
        *group_cols,
        "price",
        *(F.col(f"{name}_total").alias(name) for name in _offer_metrics()),
        F.col("priced_cnt_before").alias("cheaper_cnt"),
        F.col("offer_cents_before").alias("cheaper_cents"),
    )
    return skew_join(quotes, metrics, ["transaction_id", "price"])
