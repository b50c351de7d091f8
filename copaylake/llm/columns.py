"""Helpers for adding operator output columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def fingerprint(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible in any corpus."""
    hashes = F.struct(F.xxhash64(F.lit(1), *columns), F.xxhash64(F.lit(2), *columns))
    # Match the type read back from Parquet. Otherwise a join would add a cast and lose its partitioning.
    return hashes.cast("struct<high: bigint, low: bigint>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_name = unique_column_name(df, "findings")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` and add the output of ``derive`` using :func:`with_struct_fields`.

    ``derive`` receives the matching lookup row as a struct, or null if there is no match.
    ``lookup_df`` must be unique on its ``key`` column. Both sides enter the join without a known
    partitioning, so adaptive query execution can split a hot key.
    """
    key_name = unique_column_name(df, "key")
    entry_name = unique_column_name(df, "entry")
    entries = lookup_df.select(F.struct("*").alias(entry_name))
    joined = df.withColumn(key_name, join_key).join(
        entries, F.col(key_name) == F.col(entry_name)["key"], "left"
    )
    return with_struct_fields(joined, derive(F.col(entry_name))).drop(
        key_name, entry_name
    )
