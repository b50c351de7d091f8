"""Rank each quote's alternatives by expected saving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.claims.follow_up import FILL_WINDOW_DAYS, get_filled_drugs
from copaylake.functions import money
from copaylake.functions.flags import null_as_false
from copaylake.functions.times import utc_day_number
from copaylake.models.linear import HOLDOUT_START, FeatureSpec, fit_logistic, log_size
from copaylake.operators.joins import skew_join
from copaylake.operators.running import find_split_points, add_running_totals
from copaylake.silver.entities import current_quotes
from copaylake.sources.schemas import (
    ALTERNATIVES,
    CLAIMS,
    PRESCRIBERS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feeds

_OFFER_FEATURE_COLS = [
    "alt_drug_type",
    "alt_prior_auth_required",
    "is_preferred",
    "formulary_tier",
]
_PRESCRIBER_FEATURE_COL = "prescribing_behavior_segment"


def build_offer_features(
    quotes: DataFrame,
    alternatives: DataFrame,
    requests: DataFrame,
    prescribers: DataFrame,
) -> DataFrame:
    """Return each distinct alternative of a current quote with the features available at offer time.

    Negative prices are data errors and are treated as null.
    """
    price = F.col("alt_price_quote")
    alternatives = alternatives.withColumn("alt_price_quote", F.when(price >= 0, price))
    latest_quotes = current_quotes(
        quotes,
        "drug_ndc",
        "price_quote",
        "prior_auth_required",
        "response_timestamp_utc",
    )
    request_attrs = requests.groupBy("transaction_id").agg(
        F.min("prescriber_sk").alias("prescriber_sk"),
        (F.count("member_sk") > 0).alias("has_member"),
    )
    min_prices = alternatives.groupBy("transaction_id").agg(
        F.min("alt_price_quote").alias("lowest_price")
    )
    enriched_quotes = (
        latest_quotes.join(min_prices, "transaction_id")
        .join(request_attrs, "transaction_id", "left")
        .join(
            prescribers.select("prescriber_sk", _PRESCRIBER_FEATURE_COL),
            "prescriber_sk",
            "left",
        )
    )
    offer_cols = [
        "transaction_id",
        "alt_row_id",
        "alt_drug_ndc",
        "alt_rank",
        *_OFFER_FEATURE_COLS,
    ]
    offers = alternatives.select(*offer_cols, "alt_price_quote").distinct()
    return skew_join(offers, enriched_quotes, "transaction_id").select(
        *offer_cols,
        "price_quote",
        "prior_auth_required",
        _PRESCRIBER_FEATURE_COL,
        money.subtract_amounts("price_quote", "alt_price_quote").alias("saving"),
        (F.col("alt_price_quote") == F.col("lowest_price")).alias("is_cheapest"),
        (F.col("alt_drug_ndc") == F.col("drug_ndc")).alias("is_quoted_drug"),
        F.when(F.col("has_member"), utc_day_number("response_timestamp_utc")).alias(
            "quote_day"
        ),
    )


def rank_alternatives(
    quotes: DataFrame,
    alternatives: DataFrame,
    requests: DataFrame,
    claims: DataFrame,
    prescribers: DataFrame,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Rank the alternatives of each current quote by ``expected_saving`` within their transaction.

    The expected saving is the saving (0 if null or negative) times ``take_probability``, the probability
    that the patient fills the alternative. ``was_taken`` is the observed label. It is null when claims
    cannot determine it: the quote has no member or timestamp, its fill window extends past the last
    claim, or the offer is for the quoted drug itself. The model is trained only on quotes whose fill
    window closed before ``holdout_start``, so ``is_holdout`` rows can be used to evaluate it without leakage.
    """
    offers = materialize(
        build_offer_features(quotes, alternatives, requests, prescribers), "offers"
    )
    offers = materialize(_with_outcomes(offers, requests, claims), "outcomes")
    features = FeatureSpec(
        [
            *_OFFER_FEATURE_COLS,
            _PRESCRIBER_FEATURE_COL,
            "prior_auth_required",
            "is_cheapest",
        ],
        {
            "saves": F.col("saving") > 0,
            "log_saving": log_size("saving"),
            "log_price": log_size("price_quote"),
            "log_rank": log_size("alt_rank"),
        },
    )
    days_into_holdout = F.col("quote_day") - F.unix_date(
        F.lit(holdout_start).cast("date")
    )
    model = fit_logistic(
        offers.filter(days_into_holdout < -FILL_WINDOW_DAYS),
        features,
        F.col("was_taken"),
    )
    scored = model.predict(offers, "take_probability").select(
        "transaction_id",
        "alt_row_id",
        "alt_drug_ndc",
        "saving",
        "take_probability",
        (F.col("take_probability") * F.greatest("saving", F.lit(0.0))).alias(
            "expected_saving"
        ),
        "was_taken",
        null_as_false(days_into_holdout >= 0).alias("is_holdout"),
    )
    return _rank_by_expected_saving(scored)


def _with_outcomes(
    offers: DataFrame, requests: DataFrame, claims: DataFrame
) -> DataFrame:
    last_fill_day = claims.agg(F.max(utc_day_number("fill_date_utc"))).first()[0]
    can_label = (
        F.col("quote_day") + FILL_WINDOW_DAYS <= F.lit(last_fill_day)
    ) & ~null_as_false(F.col("is_quoted_drug"))
    filled_drugs = get_filled_drugs(
        offers.filter(can_label).withColumnRenamed("alt_drug_ndc", "ndc"),
        requests,
        claims,
    )
    join_keys = ["transaction_id", "alt_drug_ndc"]
    joined = skew_join(
        offers, filled_drugs.withColumnRenamed("ndc", "alt_drug_ndc"), join_keys, "left"
    )
    return joined.withColumn(
        "was_taken", F.when(can_label, null_as_false(F.col("filled")))
    ).drop("filled")


def _rank_by_expected_saving(scored: DataFrame) -> DataFrame:
    sort_keys = {
        "less_saving": -F.col("expected_saving"),
        "is_unpriced": F.col("saving").isNull(),
        "less_likely": -F.col("take_probability"),
    }
    order_cols = [*sort_keys, "alt_row_id"]
    offers = scored.withColumns({**sort_keys, "offers": F.lit(1)})
    split_points = find_split_points(offers, "transaction_id", order_cols)
    with_totals = add_running_totals(
        offers,
        "transaction_id",
        order_cols,
        split_points,
        ["offers"],
        F.col("alt_row_id"),
    )
    return with_totals.select(
        *scored.columns, (F.col("offers_before") + 1).alias("saving_rank")
    )


def alternative_ranking_model(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train an uptake model on subsequent fills and rank each quote's alternatives by expected saving."""
    feeds = read_feeds(
        spark, data_dir, QUOTES, ALTERNATIVES, REQUESTS, CLAIMS, PRESCRIBERS
    )
    return rank_alternatives(*feeds, holdout_start)
