"""Helpers for creating, unioning, deduplicating and selecting rows."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from copaylake.operators.joins import crowded_keys

# Target rows per aggregation task. When nearly every row is its own group, each takes a few hundred bytes.
_ROWS_PER_PARTITION = 250_000


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are inlined in the plan and need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(values), struct_type)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune dependent work."""
    return create_local_df(spark, schema, [])


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly."""
    struct_type = StructType.fromDDL(schema)
    return rows.selectExpr(*struct_type.names).to(struct_type)


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null.

    A union followed by ``groupBy`` combines several tables by key in a single shuffle and, unlike a
    join, partially aggregates hot keys before that shuffle.
    """
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def repartition_and_deduplicate(
    rows: DataFrame, size: int = _ROWS_PER_PARTITION
) -> DataFrame:
    """Deduplicate rows and repartition them to at most roughly ``size`` rows per partition.

    Spark sizes shuffle partitions by compressed bytes, which greatly underestimates the memory needed
    to aggregate narrow rows. This runs an eager count and sizes partitions by row count instead.
    """
    num_partitions = max(
        math.ceil(rows.count() / size),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    hashed = rows.withColumn("_hash", F.hash(*rows.columns))
    if crowded_keys(hashed, "_hash", size=size) is None:
        return hashed.repartition(num_partitions, "_hash").distinct().drop("_hash")
    # Duplicates of one row would overload a task, so deduplicate map-side first at the cost of an extra shuffle.
    return hashed.distinct().repartition(num_partitions, "_hash").drop("_hash")


def max_row_per_key(
    rows: DataFrame, key: str, by: str, **aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, with a column for each ``name=aggregate`` over all of the key's rows.

    Rows are compared on ``by``, with ties broken by the remaining columns in order and nulls lowest,
    so the result is deterministic regardless of input order.
    """
    row_cols = [column for column in rows.columns if column not in aggregates]
    order_cols = [by, *(column for column in row_cols if column not in (key, by))]
    max_rows = rows.groupBy(key).agg(
        F.max(F.struct(*order_cols)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return max_rows.select(
        *(key if column == key else f"_row.{column}" for column in row_cols),
        *aggregates,
    )


def top_n_per_group(
    rows: DataFrame,
    group_col: str,
    order_cols: Sequence[Column],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1 in ``rank_col``.

    For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit
    before the shuffle, so a hot group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= size)
