from random import Random

import numpy as np
import pytest

from copaylake.llm.hashing import mix64
from copaylake.llm.queries import repeated_passages
from copaylake.llm.substring_dedup import (
    chunk_digests,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def test_gear_hashes_match_rolling_hash():
    code_points = np.random.default_rng(1).integers(0, 500, 200)
    gear_table = mix64(np.arange(500)).astype(np.uint16).tolist()
    rolling_hashes = [0]
    for code_point in code_points:
        rolling_hashes.append(
            ((rolling_hashes[-1] << 1) + gear_table[code_point]) % 2**16
        )
    assert gear_hashes(code_points).tolist() == rolling_hashes[1:]


def test_insertion_changes_only_nearby_chunks():
    text = random_text(Random(1), 3000)
    digests, doc_indices, _, _ = chunk_digests(
        [text, f"New start {text[:9000]}inserted{text[9000:]}"], 10, 24
    )
    assert (
        len(set(digests[doc_indices == 0]) - set(digests[doc_indices == 1]))
        < 15
        < (doc_indices == 0).sum() / 30
    )


@pytest.mark.parametrize("letters", [1, 5])
def test_duplicate_passages_over_fifty_words_share_a_digest(letters):
    rng = Random(letters)
    for _ in range(300):
        passage = " ".join(
            "".join(rng.choices("abcdefgh", k=letters)) for _ in range(51)
        )
        texts = [
            f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
            for _ in "ab"
        ]
        digests, doc_indices, _, _ = chunk_digests(texts, 10, 24)
        assert set(digests[doc_indices == 0]) & set(digests[doc_indices == 1])


@pytest.mark.parametrize("partitions", [1, 5])
def test_removes_later_occurrences_and_preserves_other_text(spark, partitions):
    rng = Random(2)
    passage = random_text(rng, 120)
    phrase = random_text(rng, 23)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200))
    passage_texts = [
        f"{random_text(rng, 5 + n)} {passage}\n{random_text(rng, 40)}"
        for n in range(30)
    ]
    phrase_texts = [
        f"{random_text(rng, 30)} {phrase} {random_text(rng, 30)}" for _ in range(10)
    ]
    long_text = random_text(rng, 200_000)
    texts = [
        *passage_texts,
        *phrase_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        cjk_text,
        long_text,
        cjk_text,
        long_text,
    ]
    rows = (
        remove_repeated_passages(make_documents(spark, texts).repartition(partitions))
        .orderBy("doc_id")
        .collect()
    )

    for row, text in zip(rows[1:30], texts[1:30], strict=True):
        ((start, end),) = row.removed_spans
        assert text[start:end] in passage and len(text[start:end].split()) > 85
        assert (row.text, row.removed_chars) == (text[:start] + text[end:], end - start)
    assert [row.text for row in [rows[0], *rows[30:]]] == [
        texts[0],
        *texts[30:-2],
        "",
        "",
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_removes_duplicate_passage_at_exact_boundaries(spark, partitions):
    rng, cases = Random(4), []
    for n in range(40):
        inner_passage = random_text(rng, 51 + n)
        # The outer passage's prefix and suffix first appear around text that is already a duplicate.
        outer_passage = f"{random_text(rng, 3)} {inner_passage} {random_text(rng, 3)}"
        for marker, passage, removed in (
            ("A", inner_passage, ""),
            ("B", outer_passage, inner_passage),
            ("C", outer_passage, outer_passage),
        ):
            text = f"{random_text(rng, n)} {marker} {passage} {marker} {random_text(rng, 40 - n)}"
            cases.append((text, text.replace(removed, "")))
    texts, expected = zip(*cases, strict=True)
    rows = (
        remove_repeated_passages(make_documents(spark, texts).repartition(partitions))
        .orderBy("doc_id")
        .collect()
    )
    assert tuple(row.text for row in rows) == expected


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    rng = Random(3)
    first = random_text(rng, 80)
    second = random_text(rng, 80)
    cases = [
        (1, first, first),
        (1, first, first),
        (1, second, second),
        (None, first, ""),
        (2, second, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string, wanted string", cases), "removed_chars"
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert len(rows) == len(cases) and all(row.text == row.wanted for row in rows)
    assert_input_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_detects_long_duplicates_in_corpus_without_false_positives(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    seen_by_size = {24: set(), 51: set()}
    for row in repeated_passages(spark, small_dir).orderBy("doc_id").collect():
        words = texts[row.doc_id].split()
        has_duplicate = dict.fromkeys(seen_by_size, False)
        for size, seen_ngrams in seen_by_size.items():
            for start in range(len(words) - size + 1):
                has_duplicate[size] |= (
                    ngram := tuple(words[start : start + size])
                ) in seen_ngrams
                seen_ngrams.add(ngram)
        assert has_duplicate[51] <= bool(row.removed_spans) <= has_duplicate[24]
