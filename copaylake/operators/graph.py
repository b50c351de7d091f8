"""Graph algorithms implemented as iterative joins and aggregations over an edge table (``src``, ``dst``).

Neighbours are aggregated with ``min`` and never collected, so high-degree nodes are safe. Each
iteration is written to the shared checkpoint directory to truncate lineage and survive executor loss,
and is deleted once the next one is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copaylake.operators.joins import skew_join
from copaylake.sources.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (minimum node id) and the component's ``size``."""
    leaves = find_component_leaves(edges)
    sizes = leaves.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members = skew_join(leaves, sizes, "component").select("node", "component", "size")
    return members.union(sizes.select("component", "component", "size"))


def find_component_leaves(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component`` root, the minimum node id reachable from it.

    Alternates large-star and small-star steps until each component is a star around its root
    (Kiveris et al., Connected Components in MapReduce and Beyond, 2014). The number of iterations
    grows with the logarithm of a component's size, not with its diameter.
    """
    oriented_edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    checkpointer = IterationCheckpointer("links")
    oriented_edges = checkpointer.store(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.store(
            _small_star(_large_star(oriented_edges)).distinct()
        )
    return oriented_edges.toDF("node", "component")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its ``distance`` for each ``node`` that can reach one of ``targets``.

    Edges must have a non-negative ``length``. Ties go to the smallest target id, but a target always
    maps to itself. This multi-source shortest-path search runs backwards from the targets, one hop
    per iteration, expanding only the nodes improved in the previous iteration until it converges.
    """
    pruned_edges = edges.filter(F.col("src") != F.col("dst")).distinct()
    pruned_edges = materialize(
        skew_join(pruned_edges, targets.toDF("src"), "src", "anti"), "edges"
    )
    initial_path = F.struct(F.lit(0).alias("distance"), F.col("node").alias("target"))
    paths = targets.toDF("node").select(
        "node", initial_path.alias("way"), F.lit(True).alias("improved")
    )
    extended_path = F.struct(
        (F.col("way.distance") + F.col("length")).alias("distance"), "way.target"
    )
    checkpointer = IterationCheckpointer("reached")
    while True:
        frontier = paths.filter("improved").withColumnRenamed("node", "dst")
        new_paths = pruned_edges.join(frontier, "dst").select(
            "src", extended_path, "improved"
        )
        candidates = paths.withColumn("improved", F.lit(False)).union(new_paths)
        shortest_paths = candidates.groupBy("node").agg(
            F.min(F.struct("way", "improved")).alias("best")
        )
        paths = checkpointer.store(shortest_paths.select("node", "best.*"))
        if paths.filter("improved").isEmpty():
            return paths.select("node", "way.*")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return skew_join(edges, min_neighbours, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
