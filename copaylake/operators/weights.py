"""Frequency weights for representing duplicate rows.

A left join to a table with duplicate keys fans out rows. When only aggregates are needed, keeping
each row once and weighting it by the join's fan-out gives the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.operators.joins import skew_join

WEIGHT_COL = "_copies"


def row_weight(rows: DataFrame) -> Column:
    """Return the weight column, or a literal 1 if the rows are unweighted."""
    return F.col(WEIGHT_COL) if WEIGHT_COL in rows.columns else F.lit(1).cast("bigint")


def weighted_count(rows: DataFrame, condition: Column) -> Column:
    """Return an aggregate that sums the weights of the rows matching ``condition``."""
    return F.sum(F.when(condition, row_weight(rows)).otherwise(0))


def weight_by_join_matches(
    rows: DataFrame, other: DataFrame, join_key: str
) -> DataFrame:
    """Multiply each row's weight by its fan-out in a left join to ``other``.

    Zero or one match yields one row, so only duplicate keys are looked up. They are often few enough to broadcast.
    """
    match_counts = (
        other.groupBy(join_key)
        .agg(F.count("*").alias("_matches"))
        .filter("_matches > 1")
    )
    weight = row_weight(rows) * F.coalesce("_matches", F.lit(1))
    return (
        skew_join(rows, match_counts, join_key, "left")
        .withColumn(WEIGHT_COL, weight)
        .drop("_matches")
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, summing their weights."""
    columns = [column for column in rows.columns if column != WEIGHT_COL]
    return rows.groupBy(columns).agg(F.sum(row_weight(rows)).alias(WEIGHT_COL))
