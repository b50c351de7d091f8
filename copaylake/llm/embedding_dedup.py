"""Near-duplicate detection for embeddings, partitioned by spherical k-means.

Each vector is assigned to the cell of its nearest centroid (its primary cell) and replicated to cells
with a nearby boundary, so that pairs spanning a boundary are still compared. Within a cell, cosine
similarities are computed by block matrix multiplication. Large cells are split into blocks, with one
task per pair of blocks. Cell and block assignments use narrow rows; the vectors are joined back last.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.llm.batches import (
    make_batched_udf,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from copaylake.llm.columns import fingerprint, with_lookup
from copaylake.llm.links import (
    TILE_LINKS_SCHEMA,
    group_by_tile,
    cluster_items,
    collapse_exact_duplicates,
    summarize_tile,
    split_tile,
)
from copaylake.llm.vectors import to_matrix, is_finite, normalize_rows
from copaylake.operators.joins import skew_join

_SAMPLES_PER_CELL = 32
_KMEANS_PASSES = 10
# Number of vectors per matrix multiplication against a block or the centroids.
_CHUNK_ROWS = 256
_CELL_KEYS = ("label", "width", "cell")


def classify_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    reach: float = 0.5,
    cell_size: int = 512,
    block_size: int = 2048,
    sample_size: int = 2**18,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum vec_id in the connected component) and ``kept``.

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine similarity is
    at least ``threshold``. ``kept`` marks each component's representative, whose vec_id equals its component_id.

    The largest label gets one cell per ``cell_size`` vectors. Centroids are fitted on a sample of 32
    vectors per centroid, capped at ``sample_size``, and all vectors are then assigned to cells.

    If two linked vectors are in different cells, one is within half the maximum link distance of the
    boundary. Each vector probes the cells within ``reach`` times that half-distance. A reach of 1
    therefore finds every link; the default probes far fewer cells and can only miss links that cross a
    boundary at a steep angle.

    A row has no links if its label is null, or if its ``embedding`` is null, empty, all zeros or
    contains a null or non-finite value. Duplicate rows link to each other and get the same result.
    A row with a null vec_id is linked as usual but never kept.
    """
    # Shuffle single-precision vectors as is; the task that multiplies them upcasts to double.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    label = F.col("label")
    is_valid = (
        label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    key = F.when(is_valid, fingerprint(label, vector))
    valid_df = embeddings.filter(is_valid).select(
        key.alias("key"),
        F.col("vec_id").alias("id"),
        label,
        F.size(vector).alias("width"),
        vector.alias("vector"),
    )
    centroids = deduplicate_centroids(
        _fit_centroids(valid_df, cell_size, sample_size), threshold
    )
    margin = reach * math.sqrt(2 - 2 * threshold) / 2
    items = collapse_exact_duplicates(_assign_cells(valid_df, centroids, margin))
    tiles = group_by_tile(
        _replicate_to_blocks(
            items, valid_df.select("key", "vector").dropDuplicates(["key"]), block_size
        ),
        *_CELL_KEYS
    )
    clusters = cluster_items(
        items,
        tiles.applyInArrow(
            lambda tile: _compare_tile(tile, threshold), TILE_LINKS_SCHEMA
        ),
    )

    def build_result(entry: Column) -> Column:
        component_id = F.coalesce(entry["class_id"], "vec_id")
        return F.struct(
            F.coalesce(entry["n_links"], F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
        )

    return with_lookup(
        embeddings, key, clusters.filter(F.col("n_links") > 0), build_result
    )


def spherical_kmeans(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit unit centroids to randomly ordered unit vectors. An empty cluster keeps its previous centroid."""
    centroids = vectors[:num_cells]
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        for chunk in _split_into_chunks(vectors):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


def deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids that are near duplicates of an earlier retained centroid.

    A large group of near duplicates produces many centroids, and each of its vectors would probe them all.
    """
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def find_probe_cells(
    vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> pa.ListArray:
    """Return each vector's primary cell, followed by the cells whose boundary with it is within ``margin``."""
    dim = min(vectors.shape[1], centroids.shape[1])
    probe_cells = []
    for chunk in _split_into_chunks(normalize_rows(vectors)):
        cosines = chunk[:, :dim] @ centroids[:, :dim].T
        primary_cells = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[primary_cells] @ centroids.T, 0)
        )
        rows, cells = np.nonzero(
            cosines.max(axis=1, keepdims=True) - cosines <= margin * centroid_distances
        )
        primary_first = np.lexsort((cells != primary_cells[rows], rows))
        probe_cells.append(
            to_list_array(
                lengths_to_offsets(np.bincount(rows)),
                cells[primary_first].astype(np.int32),
            )
        )
    return pa.concat_arrays(probe_cells)


def _assign_cells(df: DataFrame, centroids: np.ndarray, margin: float) -> DataFrame:
    """Replace the ``vector`` column with ``cells``, the primary and neighboring cells to probe."""
    spark = df.sparkSession
    broadcast_centroids = spark.sparkContext.broadcast(centroids)
    cells_udf = make_batched_udf(
        spark,
        lambda vectors: find_probe_cells(
            to_matrix(vectors), broadcast_centroids.value, margin
        ),
        "array<int>",
    )
    return df.withColumn("cells", cells_udf("vector")).drop("vector")


def _replicate_to_blocks(
    items: DataFrame, vectors: DataFrame, block_size: int
) -> DataFrame:
    """Join each item to its vector and replicate it to every block of each of its cells."""
    members = items.withColumn("cell", F.explode("cells")).drop("id")
    block_counts = members.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    assigned = skew_join(members, block_counts, _CELL_KEYS).withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks"))
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        assigned.join(vectors, "key")
        .withColumn("other", other_block)
        .drop("key", "blocks")
    )


def _fit_centroids(df: DataFrame, cell_size: int, sample_size: int) -> np.ndarray:
    group_counts = df.groupBy("label", "width").agg(
        F.count_distinct("key.low").alias("count")
    )
    max_group_size, dim = group_counts.agg(F.max(F.struct("count", "width"))).first()[
        0
    ] or (0, 1)
    num_cells = min(
        math.ceil(max_group_size / cell_size), sample_size // _SAMPLES_PER_CELL
    )
    if num_cells <= 1:
        return np.zeros((1, dim))
    num_samples = num_cells * _SAMPLES_PER_CELL
    # Pre-filter by hash so that each task doesn't send its full top-N rows to a single task.
    is_sampled = F.pmod("key.high", F.lit(max_group_size)) < 2 * num_samples
    sample = (
        df.filter((F.col("width") == dim) & is_sampled)
        .dropDuplicates(["key"])
        .orderBy("key.low")
        .limit(num_samples)
    )
    return spherical_kmeans(
        normalize_rows(to_matrix(sample.select("vector").toArrow()["vector"])),
        num_cells,
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = normalize_rows(to_matrix(tile["vector"]))
    left, right = split_tile(tile)
    right_transposed = vectors[right].T
    is_similar = np.concatenate(
        [
            chunk @ right_transposed >= threshold
            for chunk in _split_into_chunks(vectors[left])
        ]
    )
    if is_similar.any():
        is_similar &= _owned_pair_mask(
            tile["cells"].combine_chunks(), tile["cell"][0].as_py(), left, right
        )
    return summarize_tile(tile, is_similar)


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_CHUNK_ROWS, len(vectors), _CHUNK_ROWS))


def _owned_pair_mask(
    cells: pa.ListArray, cell: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs this cell owns. A pair's owner is its lowest primary cell that both vectors probe."""
    probe_cells = cells.flatten().to_numpy()
    offsets = lengths_to_offsets(cells.value_lengths().to_numpy())
    primary_cells, primary_indices = np.unique(
        probe_cells[offsets[:-1]], return_inverse=True
    )
    # owns_pair[i, j]: this is vector i's primary cell, and it owns i's pairs with vectors from primary_cells[j].
    owns_pair = np.repeat(
        (primary_cells[primary_indices] == cell)[:, None], len(primary_cells), axis=1
    )
    is_lower_primary = (probe_cells < cell) & np.isin(probe_cells, primary_cells)
    owns_pair[
        offsets_to_parent_indices(offsets)[is_lower_primary],
        np.searchsorted(primary_cells, probe_cells[is_lower_primary]),
    ] = False
    return (
        owns_pair[left][:, primary_indices[right]]
        | owns_pair[right][:, primary_indices[left]].T
    )
