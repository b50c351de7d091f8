"""Joins that stay parallel under key skew.

Spark broadcasts a side whose size is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
both sides otherwise. This module never forces a broadcast.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.functions.flags import not_null
from copaylake.sources.scratch import materialize

# Keys with more rows than this use a strategy that avoids join fan-out.
CROWD_SIZE = 256
# Keys with more rows than this are too large for a single task.
HOT_SIZE = 200_000

# Expected number of sampled rows for a key whose row count equals the threshold.
_SAMPLED_ROWS = 16
_MAX_LISTED_KEYS = 10_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a :func:`splittable_join` on inputs that may have just been aggregated or joined on the join key.

    Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle.
    An already partitioned input would keep a hot key in one task, so a new shuffle is forced.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return splittable_join(
        _reset_output_partitioning(left, keys),
        _reset_output_partitioning(right, keys),
        keys,
        how,
        condition,
    )


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join whose skewed partitions AQE can split.

    Unless forced, AQE splits a join only if no downstream operator relies on its output partitioning.
    Input partitioning is preserved, so tables bucketed by the join key are joined without a shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined = _join(
        left, right, keys, how, operator.eq, [] if condition is None else [condition]
    )
    is_skew_join_forced = (
        left.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    )
    return joined if is_skew_join_forced else _reset_output_partitioning(joined, keys)


def left_join_many(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join to a table that may have any number of rows per key.

    AQE splits only the left side of a left join. Keys that are hot on the right always have a match,
    so they use an inner join instead, where both sides can be split.

    For the remaining keys, the right side is never broadcast, since that would concentrate the join
    fan-out in the few tasks that read the left side.
    """
    hot_keys = crowded_keys(right, *keys, size=HOT_SIZE)
    if hot_keys is None:
        return splittable_join(left, right.hint("merge"), keys, "left")
    (cold_left, hot_left), (cold_right, hot_right) = split_by_keys(
        left, hot_keys
    ), split_by_keys(right, hot_keys)
    cold_joined = splittable_join(cold_left, cold_right.hint("merge"), keys, "left")
    return cold_joined.unionByName(splittable_join(hot_left, hot_right, keys))


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match, as they do in ``groupBy``."""
    return _join(left, right, on, how, F.equal_null, [])


def crowded_keys(
    rows: DataFrame, *keys: str, size: int | None = None
) -> DataFrame | None:
    """Return the keys with more than roughly ``size`` rows (default ``CROWD_SIZE``), or None if there are none.

    Eagerly counts a sample of the key columns, so unskewed data gets a plan without a skew-handling
    branch. Sampling only affects the strategy chosen, not the result. The keys are inlined in the
    plan, or materialized if there are many, so that every consumer sees the same set.
    """
    size = size or CROWD_SIZE
    fraction = min(1.0, _SAMPLED_ROWS / size)
    counts = (
        rows.select(*keys)
        .filter(not_null(*keys))
        .sample(fraction, seed=1)
        .groupBy(*keys)
        .count()
    )
    frequent_keys = counts.filter(F.col("count") > size * fraction).select(*keys)
    collected_keys = frequent_keys.limit(_MAX_LISTED_KEYS + 1).toArrow()
    if collected_keys.num_rows > _MAX_LISTED_KEYS:
        return materialize(frequent_keys, "crowded-keys")
    return (
        rows.sparkSession.createDataFrame(collected_keys, frequent_keys.schema)
        if collected_keys.num_rows
        else None
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (unmatched, matched) by whether their key appears in ``keys``."""
    unmatched, matched = (
        skew_join(rows, keys, keys.columns, how) for how in ("anti", "semi")
    )
    return _reset_output_partitioning(
        unmatched, keys.columns
    ), _reset_output_partitioning(matched, keys.columns)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    equality_fn: Callable[[Column, Column], Column],
    conditions: list[Column],
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        equality_fn(F.col(key), F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), key_conditions + conditions, how
    ).drop(*aliases.values())


def _reset_output_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Wrap the keys in a no-op expression so that Spark can't reuse the existing partitioning.
    return rows.withColumns(
        {key: F.when(F.col(key).isNotNull(), F.col(key)) for key in keys}
    )
