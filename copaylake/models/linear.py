"""Linear and logistic regression over named columns, with support for missing and unseen values.

Categorical features are hashed, so every value gets a coefficient regardless of cardinality and no
vocabulary is collected. Duplicate examples are aggregated into one weighted row before MLlib training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.sources.scratch import materialize

# Models are trained on data before this UTC date and evaluated on data on or after it.
HOLDOUT_START = "2026-01-01"

# The hash space is sized to make collisions unlikely, capped at this many bits.
_HASH_BITS = 18
# Strength of the ridge (L2) penalty, expressed as an equivalent number of training examples.
_PRIOR_EXAMPLES = 1.0
_ESTIMATOR_COL_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "count",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class FeatureSpec:
    """A model's features: categorical column names (``categories``) and numeric expressions (``numbers``).

    Categorical values are trimmed and lowercased, and null is a valid category. Numeric nulls are imputed as 0.
    """

    categories: Sequence[str]
    numbers: Mapping[str, Column] = field(default_factory=dict)

    def texts(self) -> dict[str, Column]:
        normalized = {
            name: F.lower(F.trim(F.col(name).cast("string")))
            for name in self.categories
        }
        return {
            f"_{name}": F.coalesce(column, F.lit(""))
            for name, column in normalized.items()
        }

    def values(self) -> dict[str, Column]:
        return {
            f"_{name}": F.coalesce(column.cast("double"), F.lit(0.0))
            for name, column in self.numbers.items()
        }

    def vectorize(self, df: DataFrame, hash_size: int) -> DataFrame:
        """Add the hashed feature vector. ``df`` must have the columns from :meth:`texts` and :meth:`values`."""
        input_cols = [*self.texts(), *self.values()]
        return FeatureHasher(
            numFeatures=hash_size, inputCols=input_cols, outputCol="_features"
        ).transform(df)


@dataclass(frozen=True)
class LinearModel:
    """A fitted MLlib model, or a constant prediction if all training labels were identical."""

    features: FeatureSpec
    hash_size: int
    fitted: Model | float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the predicted value, or the positive-class probability for a logistic model."""
        if isinstance(self.fitted, float):
            return df.withColumn(output_col, F.lit(self.fitted))
        inputs = df.withColumns(self.features.texts() | self.features.values())
        scored = self.fitted.transform(self.features.vectorize(inputs, self.hash_size))
        prediction = (
            vector_to_array("_chances")[1]
            if "_chances" in scored.columns
            else F.col("_prediction")
        )
        return scored.select(*df.columns, prediction.alias(output_col))


def fit_logistic(
    train_df: DataFrame, features: FeatureSpec, label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean ``label``. Rows with a null label are dropped."""
    return _fit(
        train_df,
        features,
        label,
        LogisticRegression(**_ESTIMATOR_COL_PARAMS, probabilityCol="_chances"),
    )


def fit_ridge(train_df: DataFrame, features: FeatureSpec, label: Column) -> LinearModel:
    """Fit a ridge regression on a numeric ``label``. Rows with a null label are dropped."""
    return _fit(
        train_df,
        features,
        label,
        LinearRegression(**_ESTIMATOR_COL_PARAMS, solver="l-bfgs"),
    )


def log_size(amount: Column | str) -> Column:
    """Return ``log1p(amount)``, treating null and negative amounts as 0."""
    return F.log1p(F.greatest(amount, F.lit(0)))


def _fit(
    train_df: DataFrame,
    features: FeatureSpec,
    label: Column,
    estimator: LinearRegression | LogisticRegression,
) -> LinearModel:
    input_exprs = (
        features.texts() | features.values() | {"_label": label.cast("double")}
    )
    examples = train_df.groupBy(
        *(column.alias(name) for name, column in input_exprs.items())
    ).count()
    examples = materialize(examples.dropna(), "examples")
    feature_cnt_expr = sum(
        F.approx_count_distinct(name) for name in features.texts()
    ) + len(features.numbers)
    summary = examples.agg(
        F.min("_label"), F.max("_label"), F.sum("count"), feature_cnt_expr
    )
    min_label, max_label, example_cnt, feature_cnt = summary.first()
    hash_size = 2 ** min((16 * feature_cnt**2).bit_length(), _HASH_BITS)
    if min_label == max_label:
        return LinearModel(features, hash_size, min_label or 0.0)
    estimator.setParams(regParam=_PRIOR_EXAMPLES / example_cnt, standardization=False)
    return LinearModel(
        features, hash_size, estimator.fit(features.vectorize(examples, hash_size))
    )
