"""Partial quote aggregates that can be merged across deliveries, micro-batches and subtotals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from copaylake.functions.flags import is_high_cost, is_set
from copaylake.functions.money import sum_cents

_COUNT_COLUMNS = [
    "quote_cnt",
    "high_cost_cnt",
    "pa_required_cnt",
    "step_therapy_cnt",
    "priced_cnt",
]

PARTIAL_AGG_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _COUNT_COLUMNS), "price_cents double"]
)


def partial_quote_aggs() -> list[Column]:
    """Return the expressions that compute partial aggregates from quotes."""
    return [
        F.count("*").alias("quote_cnt"),
        F.count_if(is_high_cost()).alias("high_cost_cnt"),
        F.count_if(is_set("prior_auth_required")).alias("pa_required_cnt"),
        F.count_if(is_set("step_therapy_flag")).alias("step_therapy_cnt"),
        F.count("price_quote").alias("priced_cnt"),
        sum_cents("price_quote").alias("price_cents"),
    ]


def merge_partial_aggs() -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    return [F.sum(name).alias(name) for name in [*_COUNT_COLUMNS, "price_cents"]]


def mean_price_from_partials() -> Column:
    return F.try_divide("price_cents", F.col("priced_cnt") * 100.0).alias(
        "avg_price_quote"
    )
