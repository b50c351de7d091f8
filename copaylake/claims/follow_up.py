"""Match quotes to subsequent pharmacy fills.

Claims have no transaction ID and quotes have no member key. They are joined on the member from
the quote's request and on the drug, with the fill date limited to a few weeks after the quote.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import is_generic_offer, is_high_cost, is_set, not_null
from copaylake.functions.times import utc_day_number
from copaylake.operators.joins import crowded_keys, skew_join, split_by_keys
from copaylake.operators.rows import stack
from copaylake.silver.entities import (
    case_states,
    current_quotes,
    get_live_requests,
    get_unreversed_claim_rows,
    standing_claims,
)
from copaylake.sources.schemas import (
    ALTERNATIVES,
    CLAIMS,
    PRIOR_AUTHS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feeds

# A fill matches a quote if it occurs on the quote's UTC date or up to this many days later.
FILL_WINDOW_DAYS = 30


def get_requesting_members(requests: DataFrame) -> DataFrame:
    """Return the distinct, non-null transaction and member pairs in the requests."""
    return (
        requests.select("transaction_id", "member_sk")
        .filter(not_null("transaction_id", "member_sk"))
        .distinct()
    )


def match_fills(
    quoted_drugs: DataFrame, requests: DataFrame, claims: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each quoted drug to its subsequent paid, unreversed fills, adding ``member_sk`` and ``fill_day``.

    ``quoted_drugs`` has one row per ``transaction_id``, ``ndc`` and day number ``quote_day``; its other columns
    are preserved. ``how="semi"`` omits ``fill_day`` and returns one row per quoted drug and member who filled it.
    """
    fills = _bucket_fills_by_date(claims)
    bucketed_quotes = quoted_drugs.withColumn("block", _date_bucket(F.col("quote_day")))
    return _join_subsequent_fills(
        _join_candidate_members(bucketed_quotes, requests, fills),
        "quote_day",
        fills,
        how,
    )


def get_filled_drugs(
    offers: DataFrame, requests: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the distinct ``transaction_id`` and ``ndc`` of offers with a matching fill, flagged as ``filled``."""
    quoted_drugs = offers.select("transaction_id", "ndc", "quote_day").distinct()
    matches = match_fills(quoted_drugs, requests, claims, "semi")
    return matches.select(
        "transaction_id", "ndc", F.lit(True).alias("filled")
    ).distinct()


def _date_bucket(day_number: Column) -> Column:
    return F.floor(day_number / (FILL_WINDOW_DAYS + 1))


def _bucket_fills_by_date(claims: DataFrame) -> DataFrame:
    """Deduplicate paid, unreversed fills by member, drug and day, and explode them into matchable date buckets.

    Joining on the bucket (``block``) limits each row to two buckets of fills, even for high-volume members.
    """
    buckets = F.sequence(
        _date_bucket(F.col("fill_day") - FILL_WINDOW_DAYS),
        _date_bucket(F.col("fill_day")),
    )
    return (
        get_unreversed_claim_rows(claims)
        .filter(not_null("member_sk", "ndc", "fill_date_utc"))
        .select("member_sk", "ndc", utc_day_number("fill_date_utc").alias("fill_day"))
        .distinct()
        .withColumn("block", F.explode(buckets))
    )


def _join_subsequent_fills(
    bucketed_df: DataFrame, day_col: str, fills: DataFrame, how: str
) -> DataFrame:
    in_fill_window = (F.col("fill_day") - F.col(day_col)).between(0, FILL_WINDOW_DAYS)
    return skew_join(
        bucketed_df, fills, ["member_sk", "ndc", "block"], how, in_fill_window
    ).drop("block")


def _join_candidate_members(
    quoted_drugs: DataFrame, requests: DataFrame, fills: DataFrame
) -> DataFrame:
    """Join each quoted drug to the members of its transaction who may have filled it.

    For skewed transactions with many requests, members are joined to their own fills first.
    This avoids a Cartesian product of the transaction's drugs and members.
    """
    members = get_requesting_members(requests)
    skewed_keys = crowded_keys(requests, "transaction_id")
    if skewed_keys is None:
        return skew_join(quoted_drugs, members, "transaction_id")
    unskewed_members, skewed_members = split_by_keys(members, skewed_keys)
    member_fills = skew_join(
        skewed_members,
        fills.select("member_sk", "ndc", "block").distinct(),
        "member_sk",
    )
    skewed_matches = skew_join(
        quoted_drugs, member_fills, ["transaction_id", "ndc", "block"]
    )
    return stack(
        [skew_join(quoted_drugs, unskewed_members, "transaction_id"), skewed_matches]
    )


def match_last_quoted_prices(
    claims: DataFrame, quotes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Join each paid, unreversed claim to its latest matching quote and compute the price difference."""
    fill_keys = ["member_sk", "ndc", "fill_day"]
    quote_sort_key = F.struct("response_timestamp_utc", "transaction_id", "price_quote")
    daily_quotes = (
        quotes.filter(
            not_null(
                "transaction_id", "drug_ndc", "price_quote", "response_timestamp_utc"
            )
        )
        .withColumn("quote_day", utc_day_number("response_timestamp_utc"))
        .groupBy("transaction_id", F.col("drug_ndc").alias("ndc"), "quote_day")
        .agg(F.max(quote_sort_key).alias("quote"))
    )
    latest_quotes = (
        match_fills(daily_quotes, requests, claims)
        .groupBy(fill_keys)
        .agg(F.max("quote").alias("quote"))
    )
    fills = standing_claims(claims).withColumn(
        "fill_day", utc_day_number("fill_date_utc")
    )
    return skew_join(fills, latest_quotes, fill_keys, "left").select(
        "claim_id",
        "member_oop_amount",
        "quote.transaction_id",
        "quote.price_quote",
        (F.col("fill_day") - utc_day_number("quote.response_timestamp_utc")).alias(
            "days_to_fill"
        ),
        money.subtract_amounts("member_oop_amount", "quote.price_quote").alias(
            "price_gap"
        ),
    )


def compute_abandonment_rate(
    quotes: DataFrame, requests: DataFrame, alternatives: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute the fraction of live, current quotes where neither the drug nor an alternative was filled."""
    requests = get_live_requests(requests)
    eligible_quotes = get_follow_up_quotes(
        quotes, requests, "drug_ndc", "price_quote", "prior_auth_required"
    )
    eligible_quotes = materialize(eligible_quotes, "quotes")
    offers = skew_join(
        eligible_quotes,
        alternatives.select("transaction_id", "alt_drug_ndc"),
        "transaction_id",
    )
    quoted_drugs = stack(
        df.select("transaction_id", F.col(ndc_col).alias("ndc"), "quote_day")
        for df, ndc_col in ((eligible_quotes, "drug_ndc"), (offers, "alt_drug_ndc"))
    )
    filled_transactions = (
        get_filled_drugs(quoted_drugs, requests, claims).drop("ndc").distinct()
    )
    return (
        eligible_quotes.join(filled_transactions, "transaction_id", "left")
        .groupBy(
            is_high_cost().alias("high_cost"),
            is_set("prior_auth_required").alias("pa_required"),
        )
        .agg(
            F.count("*").alias("txn_cnt"),
            F.count_if(F.col("filled").isNull()).alias("abandoned_cnt"),
        )
        .withColumn("abandoned_rate", F.col("abandoned_cnt") / F.col("txn_cnt"))
    )


def compute_realized_switches(
    quotes: DataFrame, requests: DataFrame, alternatives: DataFrame, claims: DataFrame
) -> DataFrame:
    """Count current quotes with a cheaper generic, and those where it was then filled, per plan type."""
    eligible_quotes = get_follow_up_quotes(
        quotes, requests, "patient_plan_type", "drug_ndc", "price_quote"
    )
    generics = (
        alternatives.filter(is_generic_offer())
        .groupBy("transaction_id", F.col("alt_drug_ndc").alias("ndc"))
        .agg(F.min("alt_price_quote").alias("offered_price"))
    )
    offers = (
        skew_join(eligible_quotes, generics, "transaction_id")
        .filter("offered_price < price_quote AND ndc != drug_ndc")
        .select("transaction_id", "patient_plan_type", "ndc", "quote_day")
    )
    offers = materialize(offers, "offers")
    return (
        skew_join(
            offers,
            get_filled_drugs(offers, requests, claims),
            ["transaction_id", "ndc"],
            "left",
        )
        .groupBy("patient_plan_type", "transaction_id")
        .agg(F.bool_or("filled").alias("filled"))
        .groupBy("patient_plan_type")
        .agg(
            F.count("*").alias("opportunity_cnt"),
            F.count_if("filled").alias("realized_cnt"),
        )
        .withColumn("realized_rate", F.col("realized_cnt") / F.col("opportunity_cnt"))
    )


def summarize_prior_auth_fills(prior_auths: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the fill rate and average days to fill of prior authorisation cases, by latest decision and channel.

    Days to fill are measured from submission, when the patient's wait begins. Cases with a null
    member, drug or submission time can't be matched and are excluded.
    """
    group_keys = ["decision_status", "request_channel"]
    cases = (
        case_states(prior_auths)
        .filter(not_null("member_sk", "ndc", "request_timestamp_utc"))
        .withColumn("request_day", utc_day_number("request_timestamp_utc"))
        .withColumn("block", _date_bucket(F.col("request_day")))
    )
    return (
        _join_subsequent_fills(
            cases, "request_day", _bucket_fills_by_date(claims), "left"
        )
        .groupBy("pa_request_id", *group_keys)
        .agg(F.min(F.col("fill_day") - F.col("request_day")).alias("days"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("case_cnt"),
            F.count("days").alias("filled_cnt"),
            (F.count("days") / F.count("*")).alias("fill_rate"),
            F.avg("days").alias("avg_days_to_fill"),
        )
    )


def get_follow_up_quotes(
    quotes: DataFrame, requests: DataFrame, *columns: str
) -> DataFrame:
    """Return the current quotes eligible for fill matching: those with a ``quote_day`` and a member."""
    latest_quotes = current_quotes(quotes, *columns, "response_timestamp_utc")
    dated_quotes = latest_quotes.withColumn(
        "quote_day", utc_day_number("response_timestamp_utc")
    ).filter(not_null("quote_day"))
    member_transactions = (
        requests.filter(not_null("member_sk")).select("transaction_id").distinct()
    )
    return dated_quotes.join(member_transactions, "transaction_id", "semi")


def quote_claim_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quoted prices with members' actual out-of-pocket costs."""
    return match_last_quoted_prices(
        *read_feeds(spark, data_dir, CLAIMS, QUOTES, REQUESTS)
    )


def quote_abandonment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote abandonment rates by high-cost and prior authorisation flags."""
    return compute_abandonment_rate(
        *read_feeds(spark, data_dir, QUOTES, REQUESTS, ALTERNATIVES, CLAIMS)
    )


def realized_generic_switch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an opportunity to switch to a cheaper generic resulted in a fill."""
    return compute_realized_switches(
        *read_feeds(spark, data_dir, QUOTES, REQUESTS, ALTERNATIVES, CLAIMS)
    )


def pa_fill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fill rates and days to fill for prior authorisation cases."""
    return summarize_prior_auth_fills(*read_feeds(spark, data_dir, PRIOR_AUTHS, CLAIMS))
