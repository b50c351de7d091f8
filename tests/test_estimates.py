"""Test that approximate aggregates stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from copaylake.operations.requests import approx_request_reach, estimate_distinct_counts
from copaylake.pricing.quotes import approx_price_percentiles
from copaylake.sources.stores import FolderStore
from copaylake.sql import expand_subqueries
from tests.support.compare import run_sql

_PRICES_SQL = """
    SELECT drug_ndc, patient_plan_type, list(price_quote)
    FROM fact_price_quote WHERE drug_ndc IS NOT NULL AND price_quote IS NOT NULL GROUP BY ALL"""
_DISTINCT_COUNTS_SQL = """
    SELECT channel, period, count(*), count(DISTINCT COLUMNS(['transaction_id', 'member_sk', 'prescriber_sk']))
    FROM (SELECT *, unnest({periods}) AS period FROM $silver_benefit_request WHERE ts_request_utc IS NOT NULL)
    GROUP BY channel, period"""


def _index_by_group(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def _query_exact_results(query, data_dir):
    return _index_by_group(
        list(row.values())
        for row in run_sql(expand_subqueries(query), data_dir).to_pylist()
    )


def _assert_distinct_counts_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for group, (request_cnt, *estimates) in estimated.items():
        assert request_cnt == exact[group][0]
        for estimate, exact_cnt in zip(estimates, exact[group][1:], strict=True):
            assert abs(estimate - exact_cnt) <= 0.03 * exact_cnt


@pytest.mark.parametrize("data", ["messy_dir", "large_dir"])
def test_approx_percentiles_are_observed_prices_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimated = _index_by_group(approx_price_percentiles(spark, data_dir).collect())
    exact = _query_exact_results(_PRICES_SQL, data_dir)
    assert estimated.keys() == exact.keys()
    for group, (quote_cnt, min_price, max_price, *estimates) in estimated.items():
        prices = np.array(exact[group][0])
        assert (quote_cnt, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9), strict=True):
            assert estimate in prices
            assert (
                (prices < estimate).mean() - 0.005
                <= quantile
                <= (prices <= estimate).mean() + 0.005
            )


@pytest.mark.parametrize("data", ["messy_dir", "large_dir"])
def test_approx_reach_is_within_tolerance_for_months_and_rollups(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    monthly_df = approx_request_reach(spark, data_dir, str(tmp_path))
    exact = _query_exact_results(
        _DISTINCT_COUNTS_SQL.format(
            periods="[strftime(ts_request_utc, '%Y-%m'), 'ALL']"
        ),
        data_dir,
    )
    _assert_distinct_counts_close(_index_by_group(monthly_df.collect()), exact)

    sketches_df = FolderStore(spark, str(tmp_path)).read("request_reach_monthly")
    yearly_df = estimate_distinct_counts(sketches_df, F.year("month_start"))
    _assert_distinct_counts_close(
        _index_by_group(yearly_df.collect()),
        _query_exact_results(
            _DISTINCT_COUNTS_SQL.format(periods="[year(ts_request_utc)]"), data_dir
        ),
    )
