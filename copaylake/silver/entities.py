"""Derive business entities from feeds that contain duplicate, superseded and reversed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.functions.flags import is_set, not_null
from copaylake.functions.times import MIN_DATE, MAX_DATE, as_timestamp
from copaylake.operators.joins import skew_join
from copaylake.operators.rows import max_row_per_key


def current_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest quote for each transaction, breaking timestamp ties on the remaining columns.

    If ``columns`` are given, only those and ``transaction_id`` are returned. Columns after the last
    selected one are pruned, since they could only break ties between rows with identical output.
    """
    ts_column = "response_timestamp_utc"
    output_columns = ["transaction_id", *columns] if columns else quotes.columns
    last_index = max(
        quotes.columns.index(column) for column in output_columns if column != ts_column
    )
    input_columns = [
        column
        for i, column in enumerate(quotes.columns)
        if i <= last_index or column == ts_column
    ]
    quotes_with_id = quotes.select(input_columns).filter(not_null("transaction_id"))
    return max_row_per_key(quotes_with_id, "transaction_id", ts_column).select(
        output_columns
    )


def get_current_drugs(drugs: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record for each NDC."""
    return _get_latest_records(drugs, "ndc", "drug_sk", columns)


def get_current_plans(plans: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record for each plan ID."""
    return _get_latest_records(plans, "plan_id", "plan_sk", columns)


def enrolment_dates() -> tuple[Column, Column]:
    """Return a member's enrolment start and end dates, treating a null date as unbounded."""
    return (
        F.coalesce("enrollment_start_date", F.lit(MIN_DATE).cast("date")),
        F.coalesce("enrollment_end_date", F.lit(MAX_DATE).cast("date")),
    )


def standing_claims(claims: DataFrame) -> DataFrame:
    """Return the deduplicated paid rows of claims that were never reversed."""
    return _exclude_reversed(_filter_paid(claims).distinct(), claims)


def get_unreversed_claim_rows(claims: DataFrame) -> DataFrame:
    """Like :func:`standing_claims`, but skips deduplication to save a shuffle when duplicates don't matter."""
    return _exclude_reversed(_filter_paid(claims), claims)


def get_live_requests(requests: DataFrame) -> DataFrame:
    """Return the non-test requests that have a transaction ID."""
    return requests.filter(F.col("transaction_id").isNotNull() & ~is_set("is_test"))


def request_time(requests: DataFrame) -> Column:
    """Return the request timestamp, or null if the source value is missing or unparseable."""
    return as_timestamp(requests, "ts_request_utc")


def case_states(prior_auths: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest decision row for each prior authorisation case, with ``aggregates`` over all its rows."""
    return max_row_per_key(
        prior_auths, "pa_request_id", "decision_timestamp_utc", **aggregates
    )


def _get_latest_records(
    dimension: DataFrame, key: str, surrogate_key: str, columns: tuple[str, ...]
) -> DataFrame:
    records = dimension.select(key, surrogate_key, *columns).filter(not_null(key))
    return max_row_per_key(records, key, surrogate_key).drop(surrogate_key)


def _filter_paid(claims: DataFrame) -> DataFrame:
    return claims.filter(F.col("claim_status") == "PAID")


def _exclude_reversed(paid_claims: DataFrame, claims: DataFrame) -> DataFrame:
    reversed_ids = claims.filter(is_set("reversal_flag")).select("claim_id").distinct()
    return skew_join(paid_claims, reversed_ids, "claim_id", "anti")
