"""Near-duplicate clustering from pairwise comparisons, without materializing the list of pairs.

Exact duplicates are first collapsed into one item. Items are then compared in tiles: a tile compares a
block of items with itself or another block, so a group of any size is distributed across tasks of
bounded size. A tile emits one row per linked item, regardless of how many links it finds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from copaylake.operators.graph import find_component_leaves
from copaylake.operators.joins import skew_join
from copaylake.operators.rows import stack
from copaylake.sources.scratch import materialize

TILE_LINKS_SCHEMA = "node long, root long, links long"


def collapse_exact_duplicates(df: DataFrame) -> DataFrame:
    """Materialize one item per ``key``, with its minimum ``id``, row count (``copies``) and a unique ``node`` ID.

    Rows with the same key must match in every column except ``id``.
    """
    first_values = [
        F.first(column).alias(column)
        for column in df.columns
        if column not in ("key", "id")
    ]
    items = df.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_values
    )
    return materialize(
        items.withColumn("node", F.monotonically_increasing_id()), "items"
    )


def group_by_tile(tile_assignments: DataFrame, *group_cols: str) -> GroupedData:
    """Group rows by ``group_cols`` and the unordered pair of ``block`` and ``other``, which may be equal."""
    tile_keys: dict[str, Column] = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    side_flags = {
        "is_left": F.col("block") <= F.col("other"),
        "is_right": F.col("block") >= F.col("other"),
    }
    return (
        tile_assignments.withColumns(tile_keys | side_flags)
        .drop("block", "other")
        .groupBy(*group_cols, *tile_keys)
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides. A block compared with itself is on both sides."""
    return np.flatnonzero(tile["is_left"].to_numpy()), np.flatnonzero(
        tile["is_right"].to_numpy()
    )


def summarize_tile(tile: pa.Table, is_similar: np.ndarray) -> pa.Table:
    """Reduce the left-by-right matrix ``is_similar`` to a table matching ``TILE_LINKS_SCHEMA``.

    Each linked item gets the minimum node of its component within the tile and the sum of its neighbors' ``copies``.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(*split_tile(tile))] = is_similar
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    roots = np.full(len(nodes), -1)
    for start in linked_rows[np.argsort(nodes[linked_rows])]:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    link_counts = np.array(
        [copies[adjacency[row]].sum() for row in linked_rows], np.int64
    )
    return pa.table(
        {"node": nodes[linked_rows], "root": roots[linked_rows], "links": link_counts}
    )


def cluster_items(items: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return each key's per-row ``n_links``, ``class_id`` (minimum id in its cluster) and ``leads`` (representative flag).

    Each pair of items must have been compared in at most one tile.
    """
    links = materialize(tile_links, "tile-links")
    leaves = find_component_leaves(
        links.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    )
    node_records = stack(
        [
            items.select("node", "key", "id", "copies"),
            links.select("node", "links"),
            leaves,
        ]
    )
    members = node_records.groupBy("node").agg(
        F.min("key").alias("key"),
        F.min("id").alias("id"),
        (F.sum(F.coalesce("copies", "links")) - 1).alias("n_links"),
        F.coalesce(F.min("component"), "node").alias("component"),
    )
    members = materialize(members, "class-members")
    representatives = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("id"), "id", "key")).alias("leader")
    )
    return skew_join(members, representatives, "component").select(
        "key",
        "n_links",
        F.col("leader.id").alias("class_id"),
        (F.col("key") == F.col("leader.key")).alias("leads"),
    )
