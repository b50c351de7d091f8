import math

import numpy as np

from copaylake.llm.definitions import NEAREST_VECTORS
from copaylake.llm.queries import nearest_vectors
from copaylake.llm.top_k import threshold_search, top_k_inner_products
from tests.llm.support import (
    assert_matches_reference_sql,
    table,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def quantized_inner_product(left: list[float], right: list[float]) -> int:
        product = sum(
            math.floor(1024 * a) * math.floor(1024 * b)
            for a, b in zip(left, right, strict=False)
        )
        return max(1 - 2**63, min(product, 2**63 - 1))

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-quantized_inner_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def test_threshold_search_stops_early_with_exact_top_k():
    rng = np.random.default_rng(1)
    candidates = np.floor(rng.normal(0, 300, (20_000, 3)))
    queries = np.floor(rng.normal(0, 300, (20, 3)))
    matches, scored_cnt = threshold_search(
        queries, np.full(20, -1), candidates, np.arange(20_000), 5
    )
    assert (
        matches.scores.reshape(20, 5).tolist()
        == (-np.sort(-queries @ candidates.T)[:, :5]).tolist()
    )
    assert scored_cnt < 5000


def test_sharded_block_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-2, 3, (900, 3)) / 3).tolist()
    vectors[300:600] = [vectors[0]] * 300
    candidates = list(zip(rng.permutation(900).tolist(), vectors, strict=True))
    queries = [*candidates[::30], (1000, [0.0, 0.0, 0.0])]
    result_df = top_k_inner_products(
        table(spark, EMBEDDINGS_SCHEMA, queries),
        table(spark, EMBEDDINGS_SCHEMA, candidates),
        shard_size=300,
        block_size=8,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, candidates, 10
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [0.5, -0.0001]),
        (2, [1.0]),
        (3, []),
        (4, [987654.321, 3.0]),
        (5, [-987654.3, 7.0]),
        (6, [1e30, 0.0]),
    ]
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [float("nan")]),
        (10, [float("-inf")]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, valid_rows + valid_rows[:2] + invalid_rows),
        "score",
        "rank",
        "shard",
    )
    assert sorted(
        map(tuple, top_k_inner_products(df, df).collect())
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_empty_queries_or_candidates_return_no_rows(spark):
    nonempty_df = table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert (
        top_k_inner_products(nonempty_df, empty_df).collect()
        == top_k_inner_products(empty_df, nonempty_df).collect()
        == []
    )


def test_nearest_vectors_matches_reference_sql(spark, large_dir):
    assert_matches_reference_sql(
        nearest_vectors(spark, large_dir), NEAREST_VECTORS, large_dir, "embeddings"
    )
