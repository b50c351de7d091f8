"""Running totals over groups of any size.

A window function sorts each group in a single task. This module instead range-partitions each group
into ordered bins. Each bin is scanned independently, and a table with one row per bin supplies the
offset accumulated over the preceding bins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copaylake.sources.scratch import materialize

_BIN_COL = "_slice"
_SAMPLES_PER_BIN = 50


def build_cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value: str, bin_width: float, **sums: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with running totals ordered by value.

    Each ``name=expression`` produces three columns: ``name`` sums the expression over the rows with
    that value, ``name_before`` over the group's rows with a lower value (nulls first), and
    ``name_total`` over the whole group. Null keys form their own groups. Per group, a task only has to
    hold the distinct values in one bin of ``bin_width``. The histogram is materialized, so ``rows`` is
    evaluated only once.
    """
    histogram = rows.groupBy(*keys, value).agg(
        *(F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in sums.items())
    )
    binned = materialize(histogram, "histogram").select(
        F.struct(*keys).alias("_group"),
        F.coalesce(F.floor(F.col(value) / bin_width), F.lit(-(2**63))).alias(_BIN_COL),
        value,
        *sums,
    )
    bin_totals = binned.groupBy("_group", _BIN_COL).agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    bin_offsets = bin_totals.select(
        "_group",
        _BIN_COL,
        *(
            _exclusive_running_sum(name, ["_group"], [_BIN_COL]).alias(f"{name}_before")
            for name in sums
        ),
        *(
            F.sum(name).over(Window.partitionBy("_group")).alias(f"{name}_total")
            for name in sums
        ),
    )
    running_cols = {
        f"{name}_before": F.col(f"{name}_before")
        + _exclusive_running_sum(name, ["_group", _BIN_COL], [value])
        for name in sums
    }
    totals = binned.join(bin_offsets, ["_group", _BIN_COL]).withColumns(running_cols)
    return totals.select("_group.*", *totals.columns[2:])


def find_split_points(
    rows: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame | None:
    """Find split points for keys that hold more than one shuffle partition's share of the rows.

    Split points come from a fixed-size sample and only affect load balancing, never the results.
    There is at most one per requested bin, so the table is small enough to broadcast. Returns None
    if no key needs splitting.
    """
    num_bins = _get_bin_count(rows)
    fraction = min(1.0, num_bins * _SAMPLES_PER_BIN / max(rows.count(), 1))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_cols))
    split_points = (
        rows.sample(fraction, seed=1)
        .select(key, F.struct(*order_cols).alias("cut"), row_number.alias("place"))
        .filter(F.col("place") % _SAMPLES_PER_BIN == 0)
        .limit(num_bins)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("cut")).alias("_cuts"))
    )
    split_points = materialize(split_points, "cuts")
    return None if split_points.isEmpty() else split_points


def add_running_totals(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    split_points: DataFrame | None,
    sums: Sequence[str],
    previous: Column,
) -> DataFrame:
    """Add running totals per key, ordered by ``order_cols``, which must have no nulls or ties.

    Adds ``name_before``, the exclusive running sum, for each column in ``sums``, and ``previous``,
    that expression lagged by one row. ``split_points`` comes from :func:`find_split_points`.
    """
    if split_points is None:
        return rows.withColumns(
            _running_total_columns([key], order_cols, sums, previous)
        )

    def bin_rows(how: str) -> DataFrame:
        return _assign_bins(
            rows.join(F.broadcast(split_points), key, how), F.struct(*order_cols)
        )

    bin_totals = (
        bin_rows("inner")
        .groupBy(key, _BIN_COL)
        .agg(
            F.max_by(previous, F.struct(*order_cols)).alias("last"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
    offset_cols = _running_total_columns([key], [_BIN_COL], sums, F.col("last"))
    within_bin_cols = _running_total_columns(
        [key, _BIN_COL], order_cols, sums, previous
    )
    bin_offsets = bin_totals.select(
        key, _BIN_COL, *(column.alias(name) for name, column in offset_cols.items())
    )
    running_cols = {"previous": F.coalesce(within_bin_cols.pop("previous"), "previous")}
    running_cols |= {
        name: column + F.coalesce(name, F.lit(0))
        for name, column in within_bin_cols.items()
    }
    return (
        bin_rows("left")
        .join(F.broadcast(bin_offsets), [key, _BIN_COL], "left")
        .withColumns(running_cols)
        .drop(_BIN_COL)
    )


def _running_total_columns(
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Sequence[str],
    previous: Column,
) -> dict[str, Column]:
    columns = {
        f"{name}_before": _exclusive_running_sum(name, keys, order_cols)
        for name in sums
    }
    return columns | {
        "previous": F.lag(previous).over(Window.partitionBy(*keys).orderBy(*order_cols))
    }


def _exclusive_running_sum(
    name: str, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(name).over(running_window) - F.col(name)


def _get_bin_count(rows: DataFrame) -> int:
    return 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_bins(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Replace each row's sorted ``_cuts`` array with its bin index: the number of split points below ``sort_key``.

    The binary search is unrolled because a higher-order function would break whole-stage codegen
    after the preceding join, which would then copy all split points into every row.
    """
    rows = rows.withColumn(_BIN_COL, F.lit(0))
    for bit in reversed(range(_get_bin_count(rows).bit_length())):
        probe = F.col(_BIN_COL) + 2**bit
        rows = rows.withColumn(
            _BIN_COL,
            F.when(F.get("_cuts", probe - 1) < sort_key, probe).otherwise(
                F.col(_BIN_COL)
            ),
        )
    return rows.drop("_cuts")
