from random import Random

import pytest

from copaylake.llm.jaccard_join import (
    Similarity,
    choose_bands,
    cluster_documents,
    deduplicate_documents,
)
from copaylake.llm.queries import near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    brute_force_components,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)


def expected_components(texts: list[str | None]) -> list[tuple[int, int]]:
    tokenized = [(text or "").lower().split() for text in texts]
    ngrams = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    return brute_force_components(
        len(ngrams),
        lambda a, b: 5 * len(ngrams[a] & ngrams[b]) >= 4 * len(ngrams[a] | ngrams[b]),
    )


def collect_components(result) -> list[tuple[int, int]]:
    return [(row.class_id, row.n_links) for row in result.orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.95), (0.95, 0.99)]
)
def test_chooses_most_selective_bands_that_meet_recall(threshold, recall):
    bands, rows = choose_bands(threshold, recall, 192)
    assert bands * rows <= 192
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold ** (rows + 1)) ** (192 // (rows + 1))
    )


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="can't reach"):
        choose_bands(0.1, 0.999, 8)


def test_components_match_brute_force_when_large_cluster_spans_blocks(spark):
    rng = Random(1)
    base = random_words(rng, 150)
    chain_words = random_words(rng, 260)
    long_text = random_text(rng, 5000)
    near_duplicates = []
    for _ in range(120):
        mutated = list(base)
        for i in rng.sample(range(150), rng.randint(0, 4)):
            mutated[i] += "x"
        near_duplicates.append(" ".join(mutated))
    sliding_windows = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)
    ]
    threshold_words = random_words(rng, 54)
    boundary_cases = [
        " ".join(threshold_words),
        " ".join(threshold_words[:44]),
        " ".join(threshold_words[11:]),
        long_text,
        long_text.upper() + " more",
    ]
    texts = (
        near_duplicates
        + sliding_windows
        + boundary_cases
        + list(EDGE_CASE_TEXTS) * 2
        + [random_text(rng, 60) for _ in range(40)]
    )
    rng.shuffle(texts)
    assert collect_components(
        cluster_documents(make_documents(spark, texts), block_ngrams=6000)
    ) == expected_components(texts)


def test_dedup_compares_full_texts_and_keeps_one_row_per_cluster(spark):
    rng = Random(2)
    shared_prefix = random_text(rng, 100_000)
    short_text = random_text(rng, 50)
    rows = [
        (1, f"{shared_prefix} {random_text(rng, 50_000)}"),
        (2, f"{shared_prefix} {random_text(rng, 50_000)}"),
        (4, short_text),
        (3, f"{short_text} end"),
        (3, f"{short_text} end"),
        (None, short_text),
        (3, "another text under the same id"),
        (None, "a text without an id"),
    ]
    deduplicated = deduplicate_documents(
        with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    ).collect()
    assert sorted(rows.index((row.doc_id, row.text)) for row in deduplicated) == [
        0,
        1,
        3,
        6,
        7,
    ]
    assert_input_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert (
        cluster_documents(
            with_conflicting_columns(make_documents(spark, []), "class_id")
        ).collect()
        == []
    )


def test_corpus_components_match_brute_force(spark, small_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    assert collect_components(
        near_duplicate_classes(spark, small_dir)
    ) == expected_components(texts)


def test_large_cluster_dedup_is_linear_and_preserves_peripheral_links(spark):
    rng = Random(7)
    base = random_words(rng, 100)
    cluster = [[*base, *random_words(rng, 10)] for _ in range(400)]
    # Respectively, these match a single cluster member, only the last peripheral text, and none of the above.
    peripheral = [[*member, *random_words(rng, 20)] for member in cluster[:3]]
    transitive_match = [*peripheral[-1], *random_words(rng, 25)]
    non_match = [*base, *random_words(rng, 40)]
    texts = [
        " ".join(words)
        for words in [
            transitive_match,
            *cluster,
            *peripheral,
            non_match,
            [*non_match, "more"],
            random_words(rng, 50),
        ]
    ]
    verified_rows = spark.sparkContext.accumulator(0)

    class CountingSimilarity(Similarity):
        def verify(self, tile):
            verified_rows.add(len(tile))
            return Similarity.verify(self, tile)

    deduplicated = deduplicate_documents(
        make_documents(spark, texts), CountingSimilarity(), block_ngrams=2560
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [0, 404, 406]
    # The cluster spans 40 blocks, so an all-pairs comparison would replicate each of its texts to every block.
    assert verified_rows.value < 6 * len(texts)
