"""Packing tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into groups
of a few thousand, so tokens are shuffled once and no task holds more than one group. Each group is
packed into as few sequences of near-equal length as the differencing method allows.
"""

import heapq
import math
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copaylake.llm.batches import (
    WORD_SLICE_BYTES,
    limit_arrow_batch_size,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_slices,
)
from copaylake.llm.columns import text_or_empty
from copaylake.llm.tokens import distribute_tokenizer

_ID_BYTES = 4
# Used only to estimate the number of pieces before the texts are tokenized.
_TEXT_BYTES_PER_TOKEN = 3
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    eos_id: int = 2,
    group_pieces: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document consists of its token IDs followed by ``eos_id``, for a total of ``doc_tokens``. Each piece
    holds ``length`` tokens from ``start``, stored in ``ids`` as little-endian unsigned 32-bit integers, and
    is placed at ``offset`` in sequence ``sequence_id``. Pieces are contiguous from offset 0.

    Null or empty text produces only the EOS token. Every row is packed, including duplicates and rows
    with a null doc_id. Columns other than doc_id and text are ignored. The tokenizer file is read on the
    driver. Minimizing padding requires a mix of lengths: if all pieces are just over half the capacity,
    each gets its own sequence.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_tokenizer = distribute_tokenizer(spark, tokenizer_path)
    estimated_pieces = F.octet_length(F.col("text").cast("string")) / (
        _TEXT_BYTES_PER_TOKEN * capacity
    )
    num_pieces = (
        docs.agg(F.sum(F.greatest(F.ceil(estimated_pieces), F.lit(1)))).first()[0] or 1
    )
    num_groups = math.ceil(num_pieces / group_pieces)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts = Counter()
        for batch in batches:
            for row_slice in iter_slices(batch["text"], WORD_SLICE_BYTES):
                pieces = _split_into_pieces(
                    batch["doc_id"][row_slice],
                    get_tokenizer().encode(batch["text"][row_slice]),
                    capacity,
                    eos_id,
                )
                yield pieces.append_column(
                    "copy", _assign_duplicate_indices(pieces, seen_counts)
                )

    def pack_group(group: pa.Table) -> pa.Table:
        return _place(group, capacity, num_groups)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    pieces = texts.mapInArrow(tokenize_and_split, f"{_PIECES_SCHEMA}, copy long")
    # Salt duplicate rows to spread them across groups. This is independent of row order, so task retries are safe.
    salt = F.when(F.col("copy") > 0, F.struct("copy", F.spark_partition_id()))
    group_id = F.pmod(F.xxhash64("doc_id", "start", "ids", salt), F.lit(num_groups))
    groups = pieces.withColumn("group", group_id).drop("copy").groupBy("group")
    return groups.applyInArrow(
        pack_group, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` (excluding padding) and piece ``offsets``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        ids,
        (padded_length * _ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def partition_by_differencing(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_windows`` balanced windows, returned as (load, items) by ascending load.

    Each item starts as its own partial partition. The two partitions with the largest spread between
    maximum and minimum load are merged, pairing the heaviest windows with the lightest, until one remains.
    Empty windows aren't stored, so merge cost scales with the number of windows in the smaller partition.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        smaller, merged = sorted((first, second), key=len)
        num_pairs = max(len(merged) + len(smaller) - num_windows, 0)
        window_pairs = zip(
            merged[:num_pairs], reversed(smaller[:num_pairs]), strict=True
        )
        combined = [
            (load + other_load, items + other_items)
            for (load, items), (other_load, other_items) in window_pairs
        ]
        del merged[:num_pairs]
        for window in combined + smaller[num_pairs:]:
            insort(merged, window)
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2] if heap else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items and return the item indices for each window. No item may exceed ``capacity``.

    Exponential search from the lower bound finds a window count at which differencing fits within
    the capacity. Binary search then reduces any overshoot.
    """

    def fits_capacity(num_windows: int) -> bool:
        return all(
            load <= capacity
            for load, _ in partition_by_differencing(lengths, num_windows)
        )

    if max(lengths, default=0) > capacity:
        raise ValueError(f"An item is longer than the capacity of {capacity}")
    low = high = math.ceil(sum(lengths) / capacity)
    step = 1
    while not fits_capacity(high):
        low, high, step = high + 1, high + step, step * 2
    num_windows = low + bisect_left(range(low, high), True, key=fits_capacity)
    return [items for _, items in partition_by_differencing(lengths, num_windows)]


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_tokens = np.diff(token_offsets).astype(np.int64) + 1
    piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * _ID_BYTES),
        pa.py_buffer(ids),
    ]
    piece_bytes = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        piece_bytes,
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def _assign_duplicate_indices(pieces: pa.RecordBatch, seen_counts: Counter) -> pa.Array:
    """Return the number of earlier occurrences of each piece in this task, updating ``seen_counts``."""
    duplicate_indices = []
    checksums = (zlib.crc32(ids.as_buffer()) for ids in pieces["ids"])
    for piece_key in zip(
        pieces["doc_id"].to_pylist(),
        pieces["start"].to_pylist(),
        checksums,
        strict=True,
    ):
        duplicate_indices.append(seen_counts[piece_key])
        seen_counts[piece_key] += 1
    return pa.array(duplicate_indices, pa.int64())


def _place(group: pa.Table, capacity: int, num_groups: int) -> pa.Table:
    # Sort to break ties deterministically, regardless of row order after the shuffle.
    order = pc.sort_indices(
        group, [(name, "ascending") for name in ("doc_id", "start", "ids")]
    ).to_numpy()
    lengths = group["length"].to_numpy()
    sequence_ids, offsets = np.empty((2, len(order)), np.int64)
    for window_index, items in enumerate(
        pack_windows(lengths[order].tolist(), capacity)
    ):
        rows = order[sorted(items)]
        sequence_ids[rows] = window_index * num_groups + group["group"][0].as_py()
        offsets[rows] = np.cumsum(lengths[rows]) - lengths[rows]
    return (
        group.drop_columns("group")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )
