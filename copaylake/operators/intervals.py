"""Flatten overlapping date ranges without a self-join or exploding them into days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Added to epoch days so that dates before 1970 are also positive.
_DAY_OFFSET = 2**32


def split_overlapping_ranges(
    ranges: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Split each key's date ranges into non-overlapping periods at every range boundary.

    Ranges and periods run from ``valid_from`` to ``valid_to``, both inclusive. For each
    ``name=expression``, a period gets the maximum value among the ranges that cover it. Periods
    whose values are all null are dropped.

    This is a centred interval tree implemented with window functions. Dates are divided into aligned
    blocks of 2**level days. At exactly one level, a range starts in an even block and ends in the
    adjacent odd block, covering a suffix of the first and a prefix of the second. Within a block, a
    running maximum towards that centre point therefore includes exactly the ranges that cover a day.
    Each period is looked up once per level used by its key (about twenty at most). Rows are
    pre-aggregated by level and day before windowing, so the date span bounds the row count per key.
    """
    start, end = (
        F.unix_date(day).cast("bigint") + _DAY_OFFSET
        for day in ("valid_from", "valid_to")
    )
    range_level = F.length(F.bin(start.bitwiseXOR(end))) - 1
    null_level = F.lit(None).cast("int")
    endpoints = [
        (range_level, start),
        (range_level, end),
        (null_level, start),
        (null_level, end + 1),
    ]
    is_boundary = F.col("level").isNull()
    aggregated = (
        ranges.filter(start <= end)
        .select(
            *keys,
            F.inline(
                F.array(
                    *(
                        F.struct(level.alias("level"), day.alias("day"))
                        for level, day in endpoints
                    )
                )
            ),
            *(value.alias(name) for name, value in values.items()),
        )
        .groupBy(*keys, "level", "day")
        .agg(*(F.max(F.when(~is_boundary, F.col(name))).alias(name) for name in values))
    )

    exploded_by_level = (
        aggregated.withColumn(
            "levels", F.collect_set("level").over(Window.partitionBy(*keys))
        )
        .withColumn("is_cut", is_boundary)
        .withColumn(
            "level",
            F.explode(F.when(is_boundary, F.col("levels")).otherwise(F.array("level"))),
        )
        .withColumn(
            "block", F.call_function("shiftright", F.col("day"), F.col("level"))
        )
    )
    scan_order = F.when(F.col("block") % 2 == 0, F.col("day")).otherwise(-F.col("day"))
    block_window = Window.partitionBy(*keys, "level", "block").orderBy(scan_order)
    boundaries = (
        exploded_by_level.withColumns(
            {name: F.max(name).over(block_window) for name in values}
        )
        .filter("is_cut")
        .groupBy(*keys, "day")
        .agg(*(F.max(name).alias(name) for name in values))
    )

    next_boundary = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    periods = boundaries.select(
        *keys,
        _as_date(F.col("day")).alias("valid_from"),
        _as_date(next_boundary - 1).alias("valid_to"),
        *values,
    )
    return periods.dropna("all", subset=list(values))


def _as_date(day: Column) -> Column:
    return F.date_from_unix_date((day - _DAY_OFFSET).cast("int"))
