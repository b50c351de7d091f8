"""Jaccard similarity join on word n-grams, using MinHash locality-sensitive hashing (LSH).

1. Compute a MinHash signature for each distinct text and split it into bands. Texts that share a band
   hash are candidates. The band and row counts are derived from the target recall.
2. Group candidates into blocks anchored on the minimum node they share a bucket with, and split
   oversized blocks. Replicate each text to every block it shares a bucket with, so that it is shuffled
   once per block rather than once per candidate pair or band.
3. Compute exact Jaccard similarities on the full n-gram sets in each tile (pair of blocks).

Exact duplicates cost no more than a single text. Counting the links in a large cluster of near duplicates
takes quadratic time, with bounded memory per tile. Deduplication avoids that cost: each block of a large
cluster is first compared with the next, and texts connected by this pass aren't compared again.
A text that shares the cluster's buckets but isn't connected by this pass is still compared with the whole cluster.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.llm.batches import (
    make_batched_udf,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    iter_slices,
)
from copaylake.llm.columns import (
    fingerprint,
    text_or_empty,
    unique_column_name,
    with_lookup,
)
from copaylake.llm.hashing import is_not_space, mix64, span_hashes, word_hashes
from copaylake.llm.links import (
    TILE_LINKS_SCHEMA,
    group_by_tile,
    cluster_items,
    collapse_exact_duplicates,
    summarize_tile,
    split_tile,
)
from copaylake.operators.graph import find_component_leaves
from copaylake.operators.joins import splittable_join, skew_join
from copaylake.operators.rows import top_n_per_group
from copaylake.sources.scratch import materialize

# Target number of n-grams per block. Each task holds two blocks.
BLOCK_NGRAMS = 2**18

# Each text counts as at least this many n-grams, which bounds the number of texts per block.
_MIN_TEXT_LOAD = 256
# Number of incidence matrix columns (n-grams) per multiplication.
_MATRIX_CHUNK_COLUMNS = 2048
# Up to this many blocks, an all-pairs comparison is cheaper than another pass over the texts.
_LARGE_CLUSTER_BLOCKS = 8


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, rows) that achieves ``recall`` for pairs at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - math.pow(1 - threshold**rows, bands) >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class Similarity:
    """Links texts whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability ``recall``, and the probability increases with similarity.

    Texts are lowercased and split on whitespace. A text with fewer than ``ngram`` words forms a single
    n-gram, so all null, empty and blank texts are duplicates of each other.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's n-gram count and MinHash band hashes."""
        bands, rows = choose_bands(self.threshold, self.recall, self.max_hashes)
        ngrams, offsets = self._ngrams(texts)
        ngrams = ngrams.astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = mix64(np.arange(bands * rows)).astype(np.uint32) | 1
        signatures = np.stack(
            [
                np.minimum.reduceat(ngrams * factor, offsets[:-1])
                for factor in multipliers
            ],
            axis=1,
        )
        salted_hashes = mix64(
            signatures + (np.arange(bands * rows, dtype=np.uint64) << 32)
        )
        band_hashes = salted_hashes.reshape(-1, rows).sum(axis=1).view(np.int64)
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                to_list_array(np.arange(len(texts) + 1) * bands, band_hashes),
            ],
            ["size", "bands"],
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Find the links in a tile using exact Jaccard similarity on the full n-gram sets."""
        texts = tile["text"].combine_chunks()
        chunks = [
            (row_slice.start, *self._ngrams(texts[row_slice]))
            for row_slice in iter_slices(texts)
        ]
        ngrams = np.concatenate([hashes for _, hashes, _ in chunks])
        text_indices = np.concatenate(
            [start + offsets_to_parent_indices(offsets) for start, _, offsets in chunks]
        )
        return summarize_tile(
            tile,
            _jaccard_similarities(ngrams, text_indices, *split_tile(tile))
            >= self.threshold,
        )

    def _ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-gram hashes, including duplicates, and their per-text offsets."""
        words, word_offsets = word_hashes(texts.to_pylist(), is_not_space)
        offsets = lengths_to_offsets(
            np.maximum(np.diff(word_offsets) - self.ngram + 1, 1)
        )
        text_indices = offsets_to_parent_indices(offsets)
        starts = np.arange(offsets[-1]) + (word_offsets - offsets)[text_indices]
        return (
            span_hashes(
                words,
                starts,
                np.minimum(starts + self.ngram, word_offsets[text_indices + 1]),
            ),
            offsets,
        )


def cluster_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Add ``class_id`` (the cluster's minimum doc_id) and ``n_links`` (the number of other rows directly linked).

    Rows are keyed by their full ``text``, so ``doc_id`` may be duplicated or null; nulls sort last.
    Duplicate rows link to each other, as do null and empty texts.
    """

    def build_result(entry: Column) -> Column:
        return F.struct(
            entry["class_id"].alias("class_id"), entry["n_links"].alias("n_links")
        )

    clusters = _cluster_texts(docs, similarity, block_ngrams, count_links=True)
    return with_lookup(docs, _text_key(), clusters.drop("leads"), build_result)


def deduplicate_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Keep exactly one row, with the minimum doc_id, from each cluster found by :func:`cluster_documents`."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    clusters = _cluster_texts(docs, similarity, block_ngrams, count_links=False)
    duplicate_keys = clusters.filter(~F.col("leads")).select(
        F.col("key").alias(key_col)
    )
    distinct_docs = top_n_per_group(
        docs.withColumn(key_col, _text_key()),
        key_col,
        [F.asc_nulls_last("doc_id")],
        1,
        rank_col,
    )
    return distinct_docs.join(duplicate_keys, key_col, "anti").drop(key_col, rank_col)


def _cluster_texts(
    docs: DataFrame, similarity: Similarity, block_ngrams: int, count_links: bool
) -> DataFrame:
    texts = docs.select(
        _text_key().alias("key"),
        F.col("doc_id").alias("id"),
        text_or_empty().alias("text"),
    )
    sketch_udf = make_batched_udf(
        docs.sparkSession, similarity.sketch, "size long, bands array<long>"
    )
    items = collapse_exact_duplicates(
        texts.select("key", "id", sketch_udf("text").alias("sketch")).select(
            "key", "id", "sketch.*"
        )
    )

    buckets = _find_shared_buckets(items)
    blocks = _assign_blocks(_assign_anchors(items, buckets), block_ngrams)
    large_cluster_blocks = blocks.filter(F.col("parts") > _LARGE_CLUSTER_BLOCKS)
    if count_links or large_cluster_blocks.isEmpty():
        return cluster_items(
            items, _verify_candidates(_assign_tiles(buckets, blocks), texts, similarity)
        )

    large_cluster_texts = splittable_join(
        texts, large_cluster_blocks.select("key"), "key", "semi"
    )
    chained_links = materialize(
        _verify_candidates(
            _assign_chained_tiles(large_cluster_blocks), large_cluster_texts, similarity
        ),
        "chained-links",
    )
    blocks = _assign_blocks(
        _assign_large_cluster_anchors(blocks, chained_links, block_ngrams), block_ngrams
    )
    remaining_links = _verify_candidates(
        _assign_cross_cluster_tiles(buckets, blocks), texts, similarity
    )
    return cluster_items(items, chained_links.union(remaining_links)).drop("n_links")


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    distinct_texts = texts.select("key", "text").dropDuplicates(["key"])
    candidates = tile_assignments.select(
        "node", "key", "copies", "block", "other"
    ).join(distinct_texts, "key")
    return group_by_tile(candidates.drop("key")).applyInArrow(
        lambda tile: similarity.verify(tile), TILE_LINKS_SCHEMA
    )


def _text_key() -> Column:
    return fingerprint(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _find_shared_buckets(items: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's minimum node as ``least``."""
    entries = items.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return materialize(
        skew_join(entries, buckets.filter(F.col("size") > 1).drop("size"), "bucket"),
        "buckets",
    )


def _assign_anchors(items: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign each candidate an ``anchor`` (blocking key). Any choice is correct; this one co-locates candidate pairs."""
    min_neighbors = buckets.groupBy("node").agg(F.min("least").alias("least"))
    return skew_join(
        min_neighbors, min_neighbors.toDF("least", "anchor"), "least"
    ).join(items.drop("bands"), "node")


def _assign_large_cluster_anchors(
    blocks: DataFrame, links: DataFrame, block_ngrams: int
) -> DataFrame:
    """Assign a unique negative ``anchor`` to each connected component of ``links`` that needs multiple blocks."""
    leaves = find_component_leaves(
        links.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    )
    members = blocks.join(leaves, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    part_counts = members.groupBy("component").agg(_part_count(block_ngrams))
    large_clusters = part_counts.filter(F.col("parts") > 1).select(
        "component", (-1 - F.col("component")).alias("crowd")
    )
    return skew_join(members, large_clusters, "component", "left").withColumn(
        "anchor", F.coalesce("crowd", "anchor")
    )


def _part_count(block_ngrams: int) -> Column:
    return F.ceil(
        F.sum(F.greatest("size", F.lit(_MIN_TEXT_LOAD))) / block_ngrams
    ).alias("parts")


def _assign_blocks(anchored: DataFrame, block_ngrams: int) -> DataFrame:
    """Hash-partition each anchor's texts into ``parts`` partitions. A ``block`` is one ``part`` of an anchor."""
    members = anchored.select("node", "key", "copies", "size", "anchor")
    part_counts = members.groupBy("anchor").agg(_part_count(block_ngrams))
    partitioned = skew_join(members, part_counts, "anchor").withColumn(
        "part", F.pmod(F.xxhash64("key"), F.col("parts"))
    )
    return materialize(
        partitioned.withColumn("block", F.xxhash64("anchor", "part")), "blocks"
    )


def _assign_tiles(buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each text with every block (``other``) it shares a bucket with, including its own."""
    bucket_blocks = (
        buckets.join(blocks, "node")
        .select("bucket", F.col("block").alias("other"))
        .distinct()
    )
    return (
        skew_join(buckets, bucket_blocks, "bucket")
        .select("node", "other")
        .distinct()
        .join(blocks, "node")
    )


def _assign_chained_tiles(blocks: DataFrame) -> DataFrame:
    """Assign each text to two tiles, one shared with the previous part and one with the next."""
    tile = F.explode(
        F.array(*(F.xxhash64("anchor", F.col("part") + step) for step in (0, 1)))
    )
    return blocks.withColumn("block", tile).withColumn("other", F.col("block"))


def _assign_cross_cluster_tiles(buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign tiles like :func:`_assign_tiles`, but prune a text's own large cluster before expanding to blocks."""
    large_cluster_id = F.least("anchor", F.lit(0)).alias("crowd")
    entries = buckets.join(blocks, "node").select(
        "node", "bucket", large_cluster_id, "block"
    )
    bucket_blocks = (
        entries.drop("node").toDF("bucket", "other_crowd", "other").distinct()
    )
    needs_comparison = (F.col("crowd") == 0) | (F.col("crowd") != F.col("other_crowd"))
    candidates = skew_join(
        entries,
        bucket_blocks.drop("other").distinct(),
        "bucket",
        condition=needs_comparison,
    )
    return (
        skew_join(candidates, bucket_blocks, ["bucket", "other_crowd"])
        .select("node", "other")
        .distinct()
        .join(blocks, "node")
    )


def _jaccard_similarities(
    ngrams: np.ndarray, text_indices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between left and right texts by multiplying incidence matrices."""
    order = np.argsort(ngrams, kind="stable")
    order = order[run_start_mask(ngrams[order], text_indices[order])]
    text_indices = text_indices[order]
    is_first = run_start_mask(ngrams[order])
    set_sizes = np.bincount(text_indices)

    # N-grams that occur in only one text don't contribute to any intersection.
    is_shared = ~(is_first & np.append(is_first[1:], True))
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    bounds = np.flatnonzero(run_start_mask(columns // _MATRIX_CHUNK_COLUMNS))[1:]
    for chunk_rows, chunk_columns in zip(
        np.split(text_indices, bounds),
        np.split(columns % _MATRIX_CHUNK_COLUMNS, bounds),
        strict=True,
    ):
        incidence = np.zeros(
            (len(set_sizes), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence[chunk_rows, chunk_columns] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
