"""Tests for the linear models on synthetic data with known solutions."""

import math

import pytest
from pyspark.sql import functions as F

from copaylake.models.linear import FeatureSpec, fit_logistic, fit_ridge
from tests.support.feeds import table

_EXAMPLES_SCHEMA = "kind string, size double, outcome boolean"


@pytest.fixture
def features(spark):
    return FeatureSpec(["kind"], {"size": F.col("size")})


def _predict(spark, model, *rows):
    scored_df = model.predict(table(spark, "kind string, size double", rows), "value")
    return [row.value for row in scored_df.collect()]


def test_aggregated_examples_are_weighted_by_count(spark, features):
    train_df = spark.range(100_000).selectExpr(
        "if(id < 90000, 'a', ' B') AS kind", "1.0 AS size", "id"
    )
    model = fit_logistic(train_df, features, F.expr("id % 10 < if(kind = 'a', 1, 7)"))
    assert _predict(spark, model, ("A", 1.0), ("b", 1.0)) == pytest.approx(
        [0.1, 0.7], abs=0.002
    )


def test_ridge_recovers_linear_relationship(spark, features):
    train_df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, 'x=y', NULL) AS kind", "id % 40 / 4 AS size"
    )
    model = fit_ridge(train_df, features, F.expr("2 * size + if(kind IS NULL, 1, 5)"))
    assert _predict(
        spark, model, ("x=y", 3.0), (None, 3.0), (None, None)
    ) == pytest.approx([11, 7, 1], abs=0.01)


def test_ridge_fits_rare_categories_at_high_cardinality_without_rounding_numeric_features(
    spark, features
):
    common_df = spark.range(150_000).selectExpr(
        "string(id % 5000) AS kind", "id % 7 / 100 AS size", "50 AS level"
    )
    rare_df = table(
        spark,
        "kind string, size double, level int",
        [("low", 0.0, 0), ("high", 0.0, 100)] * 20,
    )
    model = fit_ridge(common_df.union(rare_df), features, F.expr("level + 100 * size"))
    low, high, baseline, perturbed = _predict(
        spark, model, ("low", 0.0), ("high", 0.0), ("1", 0.01), ("1", 0.02)
    )
    assert low < 5 and high > 95 and perturbed - baseline == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [("a", 1.0, True)],
        [("a", 1.0, True), ("a", 1.0, False)],
        [("a", 1.0, True), ("b", 1.0, False)],
        [(None, None, False), (None, 200.0, True)],
        [("a", 0.0, False), ("b", 90.0, True)] * 5000,
    ],
)
def test_small_or_perfectly_separable_training_sets_yield_valid_predictions(
    spark, features, examples
):
    train_df = table(spark, _EXAMPLES_SCHEMA, examples)
    test_rows = [("a", 1.0), ("new", 1e6), (None, None)]
    probabilities = _predict(
        spark, fit_logistic(train_df, features, F.col("outcome")), *test_rows
    )
    assert all(0 <= probability <= 1 for probability in probabilities)
    predictions = _predict(
        spark,
        fit_ridge(train_df, features, F.col("outcome").cast("double")),
        *test_rows,
    )
    assert all(map(math.isfinite, predictions))
