"""Exact top-k inner-product search with Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks, so neither has to fit on one
executor. Each task sorts its shard by every dimension and scans the sorted lists in the direction given
by the signs of the query components. Every vector encountered is fully scored. The values at the
current scan depth give an upper bound on the score of any unseen vector, so a query terminates once
its kth score exceeds that bound. The per-shard results are then merged.

Early termination works well on low-dimensional or skewed vectors. With many evenly distributed dimensions,
the bound decreases slowly and most of a shard is scored, at the cost of a blocked matrix multiplication.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.llm.vectors import to_matrix, is_finite
from copaylake.operators.rows import top_n_per_group

_INT64_MAX = 2**63 - 1
_NO_SCORE = -(2**63)
# Number of candidates scored against a query block at a time.
_CHUNK_ROWS = 512


class Matches(NamedTuple):
    """Parallel arrays of query row indices, candidate row indices and their scores."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


def top_k_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    scale: float = 1024,
    shard_size: int = 2**14,
    block_size: int = 2**12,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Each
    component x is quantized to floor(scale * x), and the score is the exact integer inner product, clamped
    to the range of a long. Ties go to the smaller vec_id, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Duplicate rows
    count once, and different queries with the same id share one ranking. Shorter vectors are
    zero-padded.
    """
    num_shards = max(math.ceil(candidates_df.count() / shard_size), 1)
    num_blocks = max(math.ceil(queries_df.count() / block_size), 1)
    shards_df = _quantize(candidates_df, scale).withColumns(
        {"shard": _hash_bucket(num_shards), "block": _explode_buckets(num_blocks)}
    )
    blocks_df = _quantize(queries_df, scale).withColumns(
        {"shard": _explode_buckets(num_shards), "block": _hash_bucket(num_blocks)}
    )

    def search_shard(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        vectors = to_matrix(table["vector"])
        is_query = table["is_query"].to_numpy()
        query_ids = ids[is_query]
        candidate_ids = ids[~is_query]
        matches, _ = threshold_search(
            vectors[is_query], query_ids, vectors[~is_query], candidate_ids, k
        )
        return pa.table(
            {
                "query_id": query_ids[matches.queries],
                "vec_id": candidate_ids[matches.candidates],
                "score": matches.scores,
            }
        )

    combined_df = shards_df.withColumn("is_query", F.lit(False)).unionByName(
        blocks_df.withColumn("is_query", F.lit(True))
    )
    matches_df = combined_df.groupBy("shard", "block").applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    ranked_df = top_n_per_group(
        matches_df, "query_id", [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def threshold_search(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> tuple[Matches, int]:
    """Return the top ``k`` matches per query and the number of candidates scored."""
    ascending = np.argsort(candidates, axis=0)
    descending = ascending[::-1]
    dimensions = np.arange(candidates.shape[1])
    top_matches = Matches(*np.empty((3, 0), np.int64))
    kth_score = np.full(len(queries), _NO_SCORE)
    active = np.arange(len(queries))
    unseen = np.ones(len(candidates), bool)

    prev_depth, depth = 0, k
    while len(active) and unseen.any():
        weights = queries[active]
        is_scanned = np.zeros(len(candidates), bool)
        is_scanned[descending[prev_depth:depth, (weights >= 0).any(axis=0)]] = True
        is_scanned[ascending[prev_depth:depth, (weights < 0).any(axis=0)]] = True
        new_indices = np.flatnonzero(is_scanned & unseen)
        unseen[new_indices] = False

        for chunk in np.split(
            new_indices, range(_CHUNK_ROWS, len(new_indices), _CHUNK_ROWS)
        ):
            scores = _inner_products(weights, candidates[chunk])
            scores[query_ids[active, None] == candidate_ids[chunk]] = _NO_SCORE
            min_score = np.maximum(kth_score[active], _NO_SCORE + 1)
            if len(chunk) >= k:
                min_score = np.maximum(
                    min_score, np.partition(scores, -k, axis=1)[:, -k]
                )
            rows, columns = np.nonzero(scores >= min_score[:, None])
            top_matches, ranks = _merge_top_k(
                top_matches,
                Matches(active[rows], chunk[columns], scores[rows, columns]),
                candidate_ids,
                k,
            )
            kth_score[top_matches.queries[ranks == k]] = top_matches.scores[ranks == k]

        last_idx = min(depth, len(candidates)) - 1
        terms = np.maximum(
            *(
                weights * candidates[order[last_idx], dimensions]
                for order in (ascending, descending)
            )
        )
        # Add a tolerance for rounding error. A score equal to the bound could still lose a tie to a smaller id.
        upper_bound = np.maximum(
            terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1), _NO_SCORE
        )
        active = active[~(kth_score[active] > upper_bound)]
        prev_depth, depth = depth, 2 * depth
    return top_matches, int((~unseen).sum())


def _quantize(df: DataFrame, scale: float) -> DataFrame:
    def quantize_component(component: Column) -> Column:
        # Spark's floor returns a long. Doubles too large for a long are already integral.
        return F.when(
            F.abs(component * scale) < 2.0**53, F.floor(component * scale)
        ).otherwise(component * scale)

    vector = F.transform(F.col("embedding").cast("array<double>"), quantize_component)
    quantized_df = df.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return quantized_df.filter(
        F.col("id").isNotNull() & is_finite(F.col("vector"))
    ).distinct()


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("id", "vector"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to Python integers where doubles could lose precision."""
    with np.errstate(over="ignore", invalid="ignore"):
        is_exact = (
            np.outer(
                np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
            )
            < 2**52
        )
        scores = np.where(is_exact, queries @ candidates.T, 0).astype(np.int64)
    for row, column in zip(*np.nonzero(~is_exact), strict=True):
        score = sum(
            int(a) * int(b)
            for a, b in zip(queries[row], candidates[column], strict=True)
        )
        scores[row, column] = max(-_INT64_MAX, min(score, _INT64_MAX))
    return scores


def _merge_top_k(
    old: Matches, new: Matches, candidate_ids: np.ndarray, k: int
) -> tuple[Matches, np.ndarray]:
    """Merge two sets of matches and return the top ``k`` per query with their ranks."""
    matches = np.concatenate([old, new], axis=1)
    queries, candidates, scores = matches
    matches = matches[:, np.lexsort((candidate_ids[candidates], -scores, queries))]
    ranks = np.arange(len(queries)) - np.searchsorted(matches[0], matches[0]) + 1
    return Matches(*matches[:, ranks <= k]), ranks[ranks <= k]
