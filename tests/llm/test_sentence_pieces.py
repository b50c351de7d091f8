from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from copaylake.llm.piece_merges import Merges
from copaylake.llm.queries import PIECE_MODEL, sentence_piece_ids
from copaylake.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from copaylake.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def test_adjacent_pieces_stay_separate_unless_cross_boundary_merge_has_priority():
    scores = {
        "bc": -1,
        "ab": -2,
        "aa": -3,
        "cab": -4,
        "acb": -5,
        "a": -6,
        "b": -7,
        "c": -8,
    }
    pieces = list(scores)
    merges = Merges.replay(pieces, list(scores.values()))
    cases = {
        ("a", "bc"): True,
        ("ab", "c"): False,
        ("aa", "a"): True,
        ("a", "aa"): False,
        ("c", "ab"): False,
    }
    left, right = np.array(
        [[pieces.index(piece) for piece in pair] for pair in cases]
    ).T
    assert merges.stay_apart(left, right).tolist() == list(cases.values())
    assert np.array(pieces)[~merges.is_formed].tolist() == ["acb"]


@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text("aeinst =-.\né漢и😀")
    )
)
@example(["ƀЁ"])
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_repeated_characters_merge_left_to_right(model, library):
    texts = [f"a{char * length}b" for char in " =-.*al" for length in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_batched_search_score_matches_naive_full_text_viterbi(model):
    # Synthetic log-probabilities turn the vocabulary into a unigram model.
    model = replace(
        model,
        merges=None,
        scores=model.scores - np.random.default_rng(1).uniform(5, 15, len(model.ids)),
    )
    piece_bytes = model.spellings.to_pylist()
    scores = {
        piece_bytes[token_id]: score
        for token_id, score in zip(model.ids, model.scores, strict=True)
    }
    rng = Random(1)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "=" * 70 + " " * 40,
        "Übersetzung информации",
        random_text(rng, 90),
    ]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist(), strict=True):
        data, best_scores = f" {text}".encode(), [0.0]
        for end in range(1, len(data) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores[data[start:end]]
                    for start in range(end)
                    if data[start:end] in scores
                )
            )
        assert sum(scores[piece_bytes[token_id]] for token_id in ids) == pytest.approx(
            best_scores[-1]
        )


@given(st.lists(st.text(), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_encoding_round_trips_and_is_batch_independent(model, texts):
    encoded = model.encode(pa.array(texts))
    assert model.decode(encoded).to_pylist() == texts
    assert model.encode(pa.array(texts)[-1:])[0] == encoded[-1]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(Random(2), 200_000),
        "ab" * 5000,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "ids", "decoded")
    rows = decode_pieces(encode_pieces(docs, model), model).orderBy("doc_id").collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert rows[0].ids == rows[1].ids == []
    assert_input_columns_preserved(rows)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_ids = model.encode(pa.array(["the"]))[0].as_py()
    lone_lead_byte = 3 + 0xE2
    cases = [
        (None, ""),
        ([], ""),
        ([1, *word_ids, None, -1, 10**6, 0, 2], "the"),
        ([lone_lead_byte], "\ufffd"),
    ]
    rows = decode_pieces(
        table(spark, "ids array<int>, wanted string", cases), model
    ).collect()
    assert [row.decoded for row in rows] == [row.wanted for row in rows]


def test_empty_input(spark, model):
    assert (
        decode_pieces(encode_pieces(make_documents(spark, []), model), model).collect()
        == []
    )


def test_corpus_token_ids_match_sentencepiece(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = sentence_piece_ids(spark, small_dir).join(docs, "doc_id").collect()
    assert all(row.round_trip and library.decode(row.ids) == row.text for row in rows)
    assert all(
        row.ids == library.encode(row.text) and row.n_tokens == len(row.ids)
        for row in rows
    )
