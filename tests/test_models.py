"""Tests for the models: holdout accuracy, label leakage and robustness to messy data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from copaylake.functions.times import utc_date
from copaylake.models.access import flag_events, score_access_windows
from copaylake.models.claims import predict_out_of_pocket, predict_reversals
from copaylake.models.denials import predict_denials
from copaylake.models.linear import HOLDOUT_START
from copaylake.models.ranking import rank_alternatives
from copaylake.models.volume import forecast_volume
from copaylake.reports import REPORTS
from copaylake.sources.schemas import (
    ALTERNATIVES,
    AUDIT_EVENTS,
    CLAIMS,
    DRUGS,
    PLANS,
    PRESCRIBERS,
    PRIOR_AUTHS,
    QUOTES,
    REQUESTS,
)
from copaylake.sources.stores import read_feeds
from copaylake.sql import load_query, expand_subqueries
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.feeds import at, make_feed, collect_sorted_rows


def _area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def _run_report(spark, name, data_dir) -> pd.DataFrame:
    return REPORTS[name](spark, data_dir).toArrow().to_pandas()


@pytest.mark.parametrize(
    ("name", "known", "predicted", "highest"),
    [
        ("claim_oop_model", "held_out_amounts", "predicted_oop", 1e9),
        ("claim_reversal_model", "held_out_reversals", "reversal_probability", 1),
        ("pa_denial_model", "held_out_denials", "denial_probability", 1),
        ("member_cost_segments", "member_usage", "cost_segment", 4),
        ("daily_quote_volume_forecast", "held_out_volumes", "forecast_cnt", 1e9),
    ],
)
def test_every_row_gets_valid_prediction_on_messy_data(
    spark, messy_dir, name, known, predicted, highest
):
    result_df = REPORTS[name](spark, messy_dir)
    assert_matches_sql(result_df.drop(predicted), load_query(known), messy_dir)
    assert all(
        0 <= value <= highest for (value,) in collect_sorted_rows(result_df, predicted)
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if ".models." in REPORTS[name].__module__]
)
def test_empty_feeds_yield_no_predictions(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).isEmpty()


def test_out_of_pocket_model_outperforms_median_baseline(spark, large_dir):
    train_filter = (
        "fill_date < '2026-01-01' AND NOT was_reversed AND member_oop_amount >= 0"
    )
    median = run_sql(
        expand_subqueries(
            f"SELECT median(member_oop_amount) FROM $paid_claims WHERE {train_filter}"
        ),
        large_dir,
    )[0][0]
    predictions = _run_report(spark, "claim_oop_model", large_dir)
    mae = (predictions.predicted_oop - predictions.actual_oop).abs().mean()
    assert mae <= 0.7 * (median.as_py() - predictions.actual_oop).abs().mean()


@pytest.mark.parametrize(
    ("name", "min_area", "max_bias"),
    [("claim_reversal_model", 0.67, 0.02), ("pa_denial_model", 0.72, 0.06)],
)
def test_classifier_meets_auc_and_calibration_thresholds(
    spark, large_dir, name, min_area, max_bias
):
    predictions = _run_report(spark, name, large_dir)
    labels = predictions.iloc[:, 1]
    probabilities = predictions.iloc[:, 2]
    assert _area_under_curve(labels, probabilities) >= min_area
    assert abs(probabilities.mean() - labels.mean()) <= max_bias


@pytest.mark.parametrize(
    ("predict", "source", "time", "answers"),
    [
        (
            predict_out_of_pocket,
            CLAIMS,
            "fill_date_utc",
            {"paid_amount": "1", "member_oop_amount": "{} * 9"},
        ),
        (predict_reversals, CLAIMS, "fill_date_utc", {"reversal_flag": "'N'"}),
        (
            predict_denials,
            PRIOR_AUTHS,
            "request_timestamp_utc",
            {"decision_status": "replace({}, 'APPROV', 'DENI')"},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_dir, predict, source, time, answers
):
    source_df, plans, drugs = read_feeds(spark, small_dir, source, PLANS, DRUGS)
    is_holdout = utc_date(time) >= HOLDOUT_START
    perturbed_df = source_df.withColumns(
        {
            name: F.when(is_holdout, F.expr(template.format(name))).otherwise(
                F.col(name)
            )
            for name, template in answers.items()
        }
    )
    baseline_preds = predict(source_df, plans, drugs)
    perturbed_preds = predict(perturbed_df, plans, drugs)
    label_col = baseline_preds.columns[1]
    assert collect_sorted_rows(baseline_preds, label_col) != collect_sorted_rows(
        perturbed_preds, label_col
    )
    assert_same_rows(baseline_preds.drop(label_col), perturbed_preds.drop(label_col))


def test_segments_are_compact_and_ordered_by_utilization(spark, large_dir):
    members = _run_report(spark, "member_cost_segments", large_dir)
    points = np.log1p(members[["claim_cnt", "paid_total", "oop_total"]].clip(lower=0))
    centroids = points.groupby(members.cost_segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == members.cost_segment).mean() >= 0.95
    inertia = distances[np.arange(len(members)), members.cost_segment].sum()
    assert inertia <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()


def test_forecast_outperforms_previous_month_mean(spark, large_dir):
    baseline_query = """
        SELECT patient_plan_type, count(*) / 28 AS flat FROM (SELECT DISTINCT * FROM fact_price_quote)
        WHERE strftime(response_timestamp_utc, '%Y-%m') = '2026-02' GROUP BY ALL"""
    forecast = _run_report(spark, "daily_quote_volume_forecast", large_dir)
    forecast = forecast.merge(
        run_sql(baseline_query, large_dir).to_pandas(), how="left"
    ).fillna({"flat": 0})
    assert (forecast.forecast_cnt - forecast.actual_cnt).abs().sum() <= 0.7 * (
        forecast["flat"] - forecast.actual_cnt
    ).abs().sum()


def test_forecast_recovers_weekly_seasonality_and_ignores_future_data(spark):
    weekday_counts = [9, 7, 7, 7, 6, 1, 0]
    days = [at("2025-03-03") + timedelta(days=offset) for offset in range(-21, 3)]
    quotes = [
        {
            "transaction_id": str(i),
            "patient_plan_type": "DoD",
            "response_timestamp_utc": day,
        }
        for day in days
        for i in range(weekday_counts[day.weekday()] if day < at("2025-03-03") else 50)
    ]
    forecast = collect_sorted_rows(
        forecast_volume(
            make_feed(spark, QUOTES, *quotes, *quotes), "2025-03-03", days=7
        )
    )
    assert [row[2] for row in forecast] == [50, 50, 50, 0, 0, 0, 0]
    assert [row[3] for row in forecast] == pytest.approx(weekday_counts)


def _assert_ranked_by_expected_saving(offers: pd.DataFrame) -> None:
    by_transaction = offers.sort_values(["transaction_id", "saving_rank"]).groupby(
        "transaction_id"
    )
    assert (
        by_transaction.cumcount() + 1
    ).sort_index().tolist() == offers.saving_rank.tolist()
    assert (by_transaction.expected_saving.diff().fillna(0) <= 0).all()
    assert np.allclose(
        offers.expected_saving,
        offers.take_probability * offers.saving.fillna(0).clip(lower=0),
    )


def test_ranking_predicts_alternative_uptake(spark, large_dir):
    offers = _run_report(spark, "alternative_ranking_model", large_dir)
    _assert_ranked_by_expected_saving(offers)
    holdout_offers = offers[offers.is_holdout & offers.was_taken.notna()]
    assert (
        _area_under_curve(holdout_offers.was_taken, holdout_offers.take_probability)
        >= 0.7
    )


def test_ranking_returns_every_offer_and_its_outcome_on_messy_data(spark, messy_dir):
    offers = REPORTS["alternative_ranking_model"](spark, messy_dir)
    _assert_ranked_by_expected_saving(offers.toArrow().to_pandas())
    assert_matches_sql(
        offers.select("alt_row_id", "saving", "was_taken"),
        load_query("offer_outcomes"),
        messy_dir,
    )


def test_ranking_puts_invalid_prices_last_and_labels_only_outcomes_observable_in_claims(
    spark,
):
    quote_dates = {"early": "2025-01-01", "late": "2025-02-20"}
    offers = [
        ("early", "error", -5.0),
        ("early", "own", 90.0),
        ("early", "taken", 10.0),
        ("early", "dear", 150.0),
    ]
    fill_dates = {"own": "2025-01-02", "taken": "2025-01-31", "dear": "2025-03-01"}
    quotes = [
        {
            "transaction_id": txn_id,
            "drug_ndc": "own",
            "price_quote": 100.0,
            "response_timestamp_utc": at(day),
        }
        for txn_id, day in quote_dates.items()
    ]
    alternatives = [
        {
            "alt_row_id": ndc,
            "transaction_id": txn_id,
            "alt_drug_ndc": ndc,
            "alt_price_quote": price,
        }
        for txn_id, ndc, price in [*offers, ("late", "open", 10.0)]
    ]
    claims = [
        {
            "claim_id": ndc,
            "member_sk": 1,
            "ndc": ndc,
            "claim_status": "PAID",
            "fill_date_utc": at(day),
        }
        for ndc, day in fill_dates.items()
    ]
    requests = [{"transaction_id": txn_id, "member_sk": 1} for txn_id in quote_dates]
    feeds = {
        QUOTES: quotes,
        ALTERNATIVES: alternatives,
        REQUESTS: requests,
        CLAIMS: claims,
        PRESCRIBERS: [],
    }
    ranked_rows = rank_alternatives(
        *(make_feed(spark, name, *rows) for name, rows in feeds.items())
    ).collect()
    assert {row.alt_row_id: (row.saving, row.was_taken) for row in ranked_rows} == {
        "error": (None, False),
        "own": (10.0, None),
        "taken": (90.0, True),
        "dear": (-50.0, False),
        "open": (90.0, None),
    }
    assert [row.saving_rank for row in ranked_rows if row.alt_row_id == "error"] == [4]


def test_injected_anomalies_are_flagged_with_reason(spark):
    # Synthetic baseline: daytime nurse access from the ward network and nightly backups from the server network.
    rng = random.Random(6)

    def make_access_events(role, network, hour, count=1):
        event_time = at("2025-01-01") + timedelta(days=rng.randrange(3000), hours=hour)
        return [
            {
                "user_role": role,
                "request_ip_bucket": network,
                "event_timestamp_utc": event_time,
            }
        ] * count

    baseline = [
        make_access_events("nurse", "ward", rng.choice([9, 10]))
        + make_access_events("backup", "server", 3)
        for _ in range(2500)
    ]
    anomalies = [
        make_access_events("nurse", "ward", 3),
        make_access_events("nurse", "server", 9),
        make_access_events("nurse", "ward", 10, count=300),
    ]
    anomalies.append(make_access_events("nurse", None, 9))
    rows = [row for batch in baseline + anomalies for row in batch] + [{}]
    events = make_feed(
        spark,
        AUDIT_EVENTS,
        *({**row, "audit_event_id": str(i)} for i, row in enumerate(rows)),
    )
    scored_df = score_access_windows(events.union(events))
    assert scored_df.agg(F.sum("event_cnt")).first()[0] == len(rows) - 1
    flagged_rows = collect_sorted_rows(
        scored_df.where("is_anomaly"), "user_role", "main_reason"
    )
    assert flagged_rows == [
        ("nurse", "hour"),
        ("nurse", "missing_origin"),
        ("nurse", "network"),
        ("nurse", "volume"),
    ]

    anomaly_ids = sorted((str(i),) for i in range(2 * len(baseline), len(rows) - 1))
    assert (
        collect_sorted_rows(
            flag_events(events.union(events)).where("is_anomaly"), "audit_event_id"
        )
        == anomaly_ids
    )


def test_messy_events_are_deduplicated_and_scored_if_timestamped(spark, messy_dir):
    scored_df = REPORTS["audit_access_anomalies"](spark, messy_dir)
    expected_query = "SELECT DISTINCT audit_event_id, event_timestamp_utc IS NOT NULL AS scored FROM audit_event"
    assert_matches_sql(
        scored_df.selectExpr("audit_event_id", "is_anomaly IS NOT NULL AS scored"),
        expected_query,
        messy_dir,
    )
