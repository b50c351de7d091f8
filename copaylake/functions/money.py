"""Deterministic sums and means of monetary amounts.

Amounts are doubles with two decimal places. Summing them as whole cents is exact, so results are
independent of partitioning and reproducible across runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENT_ROUNDING_SCALE = 10_000


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to cents, removing floating-point error but preserving real fractional cents.

    The result stays a double so that sums can't overflow.
    """
    return (
        F.rint(_to_column(amount) * (100 * _CENT_ROUNDING_SCALE)) / _CENT_ROUNDING_SCALE
    )


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount rounded to two decimal places."""
    return F.rint(_to_column(cents)) / 100


def sum_cents(amount: Column | str) -> Column:
    """Return the sum of the amounts in cents, or 0 if there are none."""
    return F.coalesce(F.sum(to_cents(amount)), F.lit(0.0))


def sum_amounts(amount: Column | str) -> Column:
    """Return the sum of the amounts rounded to cents, or 0 if there are none."""
    return from_cents(sum_cents(amount))


def mean(amount: Column | str, weight: Column | int = 1) -> Column:
    """Return the weighted mean of the non-null amounts, or null if there are none."""
    total_weight = F.sum(F.when(_to_column(amount).isNotNull(), weight))
    return F.try_divide(F.sum(to_cents(amount) * weight), total_weight * 100.0)


def subtract_amounts(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right``, rounded to cents."""
    return from_cents(to_cents(left) - to_cents(right))


def _to_column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount
