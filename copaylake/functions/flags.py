"""Null-safe column predicates. Each evaluates to true or false, never null."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote at or above this out-of-pocket price counts as high cost.
HIGH_COST_PRICE = 100.0


def null_as_false(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to a Parquet scan."""
    return reduce(
        operator.and_, (F.col(column).isNotNull() for column in columns), F.lit(True)
    )


def is_set(flag_col: str) -> Column:
    """Check whether a Y/N column equals exactly ``Y``."""
    return F.col(flag_col).eqNullSafe("Y")


def as_flag(condition: Column) -> Column:
    """Convert a boolean condition to a Y/N column."""
    return F.when(condition, "Y").otherwise("N")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return ~null_as_false(F.trim(text) != "")


def is_high_cost(threshold: float = HIGH_COST_PRICE) -> Column:
    return null_as_false(F.col("price_quote") >= threshold)


def is_generic_offer() -> Column:
    """Check whether the alternative's drug type is generic (case-insensitive)."""
    return F.lower("alt_drug_type").eqNullSafe("generic")
