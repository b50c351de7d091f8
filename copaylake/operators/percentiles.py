"""Exact percentiles for groups of any size.

Spark's built-in exact percentile buffers all of a group's distinct values in one task. To avoid that,
build a binned cumulative histogram, group it by its keys and apply the aggregates below.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.operators.running import build_cumulative_histogram


def build_percentile_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    bin_width: float,
    **conditions: Column
) -> DataFrame:
    """Build a histogram for computing percentiles of ``value``. Nulls are not ranked.

    Each ``name=condition`` adds a column counting the matching rows, so that other group metrics
    don't need a separate pass.
    """
    count_conditions = {"ranked": F.col(value).isNotNull(), **conditions}
    indicators = {
        name: condition.cast("int") for name, condition in count_conditions.items()
    }
    return build_cumulative_histogram(rows, keys, value, bin_width, **indicators)


def nearest_rank_percentile(value: str, quantile: Fraction) -> Column:
    """Return the value at rank ``ceil(quantile * n)`` among a group's n values, or null if it has none."""
    scaled_rank = F.col("ranked_total") * quantile.numerator + (
        quantile.denominator - 1
    )
    return _value_at_rank(
        value, F.call_function("div", scaled_rank, F.lit(quantile.denominator))
    )


def interpolated_percentile(value: str, quantile: Fraction) -> Column:
    """Return the percentile interpolated linearly between adjacent values, or null if there are none."""
    scaled_rank = (F.col("ranked_total") - 1) * quantile.numerator
    rank = F.call_function("div", scaled_rank, F.lit(quantile.denominator)) + 1
    lower = _value_at_rank(value, rank)
    upper = F.coalesce(_value_at_rank(value, rank + 1), lower)
    return lower + (upper - lower) * (
        F.max(scaled_rank % quantile.denominator) / quantile.denominator
    )


def _value_at_rank(value: str, rank: Column) -> Column:
    count_before = F.col("ranked_before")
    return F.max(
        F.when(
            (count_before < rank) & (rank <= count_before + F.col("ranked")),
            F.col(value),
        )
    )
