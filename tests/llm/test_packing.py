import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from copaylake.llm import tokens
from copaylake.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    pack_windows,
    pack_documents,
)
from copaylake.llm.queries import PACKING_TOKENIZER, packed_pieces
from copaylake.llm.tokens import CachingTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def expected_token_ids(
    texts, tokenizer_name: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_differencing_matches_known_partitions():
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_windows([51] * 500, 100)) == 500


@given(st.lists(st.integers(1, 50), max_size=60))
@settings(deadline=None, database=None)
def test_packs_each_item_once_within_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 50 for window in windows)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_caching_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 5000)
    rng = Random(1)
    fragments = [
        *"aAsté .,!'|<>\n\t1Σİ\u0301\u0338\u00a0\x1c漢",
        "'re",
        "<|endoftext|>",
        "word",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=n % 40)) for n in range(2000)
    ]
    tokenizer = CachingTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    encoded = [
        tokenizer.encode(pa.array(texts)[i : i + 100]).to_pylist()
        for i in range(0, len(texts), 100)
    ]
    assert sum(encoded, []) == expected_token_ids(texts, name)


def test_sequences_contain_every_token_exactly_once(spark):
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(rng, 20_000)] + [
        random_text(rng, n % 25) for n in range(400)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "ids", "start", "group"
    )
    packed = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=64, group_pieces=300
    )
    pieces = packed.orderBy("doc_id", "start").collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=7).collect()
    }

    unpacked_ids = [[] for _ in texts]
    for piece in pieces:
        assert piece.start == len(unpacked_ids[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        unpacked_ids[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert unpacked_ids == [[*ids, 2] for ids in expected_token_ids(texts)]
    assert all(piece.doc_tokens == len(unpacked_ids[piece.doc_id]) for piece in pieces)
    assert np.mean(sequence_lengths(pieces, 64)) > 0.97 * 64
    assert all(
        set(np.frombuffer(row.ids, "<u4")[row.n_tokens :]) <= {7}
        for row in sequences.values()
    )


def test_only_power_of_two_lengths_skip_padding(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (3, 4, 16)]
    sequences = assemble_sequences(
        table(spark, "sequence_id long, offset long, length long, ids binary", rows), 16
    )
    assert {row.n_tokens: len(row.ids) // 4 for row in sequences.collect()} == {
        3: 16,
        4: 4,
        16: 16,
    }


def test_duplicate_rows_are_all_packed_and_distributed_across_groups(spark):
    docs = table(spark, "doc_id long, text string", [(None, "the same")] * 400)
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), group_pieces=100
    ).collect()
    lengths = sequence_lengths(pieces, 4096)
    assert (len(pieces), len(lengths), sum(lengths)) == (400, 4, 1200)


def test_empty_input(spark):
    assert (
        pack_documents(
            make_documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_packed_corpus_has_correct_checksums_and_low_padding(spark, small_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    expected_ids = [
        np.array([*token_ids, 2], "<u4") for token_ids in expected_token_ids(texts)
    ]
    pieces = packed_pieces(spark, small_dir).collect()
    assert all(
        zlib.crc32(expected_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    lengths = sequence_lengths(pieces, 4096)
    assert sum(lengths) == sum(map(len, expected_ids)) > (len(lengths) - 2) * 4096
