import numpy as np
import pytest

from copaylake.llm.definitions import EMBEDDING_DUPLICATES
from copaylake.llm.embedding_dedup import (
    classify_embeddings,
    deduplicate_centroids,
    find_probe_cells,
    spherical_kmeans,
)
from copaylake.llm.queries import embedding_duplicates
from copaylake.llm.vectors import normalize_rows
from tests.llm.support import (
    assert_matches_reference_sql,
    assert_input_columns_preserved,
    brute_force_components,
    table,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_embeddings(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)),
    )


def test_kmeans_recovers_cluster_directions():
    noise = np.random.default_rng(1).normal(0, 0.1, (300, 3))
    assert spherical_kmeans(
        normalize_rows(np.tile(np.eye(3), (100, 1)) + noise), 3
    ) == pytest.approx(np.eye(3), abs=0.05)


def test_large_near_duplicate_cluster_probes_one_cell_after_centroid_dedup():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1920, 64))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (640, 64))
    fitted_centroids = spherical_kmeans(normalize_rows(vectors), 60)

    def count_probes(centroids: np.ndarray) -> np.ndarray:
        return (
            find_probe_cells(vectors[::3], centroids, margin=0.09)
            .value_lengths()
            .to_numpy()
        )

    assert count_probes(fitted_centroids).min() > 5
    assert count_probes(deduplicate_centroids(fitted_centroids, 0.93)).max() == 1


def test_full_reach_matches_brute_force_across_cells_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 5))
    vectors[:200] = vectors[0] + rng.normal(0, 0.3, (200, 5))
    vectors[200:230] = vectors[230:233].repeat(10, axis=0)
    labels = rng.integers(0, 2, 600)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )

    result = classify_embeddings(
        make_embeddings(spark, vectors, labels), reach=1, cell_size=20, block_size=30
    )
    rows = result.orderBy("vec_id").collect()
    assert [(row.component_id, row.n_links) for row in rows] == brute_force_components(
        600, lambda a, b: adjacency[a, b]
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_default_reach_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.tile([0.930001, 0.929999], 1000)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = classify_embeddings(
        make_embeddings(spark, vectors, np.zeros(4000, int)), cell_size=40
    )
    link_counts = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    assert (
        link_counts[::2].mean() >= 0.995
        and link_counts[::2].max() == 1
        and not link_counts[1::2].any()
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    vectors = (
        np.random.default_rng(5).uniform(size=(2, 64)).astype(np.float32).astype(float)
    )
    cosine = np.dot(*normalize_rows(vectors))
    df = table(
        spark,
        "vec_id long, embedding array<float>, label int",
        [(n, list(vectors[n]), 0) for n in (0, 1)],
    )
    for threshold, expected_links in ((cosine - 1e-12, 1), (cosine + 1e-12, 0)):
        assert [
            row.n_links for row in classify_embeddings(df, threshold).collect()
        ] == [expected_links, expected_links]


def test_handles_edge_case_rows(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    )
    cases = [
        *(
            (20 + i, vector, 1, 0, 20 + i)
            for i, vector in enumerate(invalid_vectors * 2)
        ),
        (1, [1.0, 0.0], 1, 3, 1),
        (2, [1e300, 1e290], 1, 3, 1),
        (2, [1e300, 1e290], 1, 3, 1),
        (None, [1e-300, 0.0], 1, 3, 1),
        (3, [1.0, 0.0], 2, 0, 3),
        (4, [1.0, 0.0], None, 0, 4),
        (5, [1.0, 0.0], None, 0, 5),
        (6, [1.0, 0.0, 0.0], 1, 0, 6),
    ]
    df = table(spark, f"{EMBEDDINGS_SCHEMA}, links long, least long", cases)
    rows = classify_embeddings(
        with_conflicting_columns(df, "kept", "vector"), cell_size=1
    ).collect()
    assert len(rows) == len(cases)
    assert all(
        (r.n_links, r.component_id, r.kept) == (r.links, r.least, r.vec_id == r.least)
        for r in rows
    )
    assert_input_columns_preserved(rows)


def test_empty_input(spark):
    assert classify_embeddings(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []


def test_embedding_duplicates_match_reference_sql(spark, small_dir):
    assert_matches_reference_sql(
        embedding_duplicates(spark, small_dir),
        EMBEDDING_DUPLICATES,
        small_dir,
        "embeddings",
    )
