"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at the word with the minimum hash
in each window of ``window`` words. Boundaries depend only on nearby characters, so they realign after
an insertion. Using the window minimum instead of the mask test common in storage systems also bounds
the chunk length, which makes detection guaranteed rather than probabilistic.

A single chunk is short enough to recur by chance in a large corpus. Its digest therefore extends over
the following chunks to reach ``min_words`` words, so every match is an exact duplicate at least that long.

Passages rarely align with chunk boundaries. A second pass, limited to the area around matched chunks,
compares all n-grams of ``min_words`` words to extend each match to the passage's first and last word.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copaylake.llm.batches import (
    make_batched_udf,
    limit_arrow_batch_size,
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    iter_slices,
)
from copaylake.llm.columns import text_or_empty, with_lookup
from copaylake.llm.hashing import (
    character_mask,
    to_code_points,
    is_not_space,
    mix64,
    span_hashes,
)

# Bit width of the gear hash, which is also the number of characters it depends on.
_GEAR_BITS = 16
# Code point ranges of scripts written without spaces, where each character counts as a word:
# Thai and Lao, and kana and CJK ideographs.
_UNSPACED_SCRIPTS = ((0x0E00, 0x0EFF), (0x3040, 0x9FFF))
_MAX_ID = 2**63 - 1
# Span states: unmatched so far, has a later duplicate, duplicates an earlier span, or covered by other duplicates.
_SINGLE, _RECURS, _REPEAT, _COVERED = range(4)
# To reduce shuffle size, each span is packed into one long: ``start << 32 | length << 2 | state``.
_CHUNKS_SCHEMA = "id long, version int, digest long, span long"
_CLEANED_SCHEMA = (
    "text string, removed_spans array<struct<start: int, end: int>>, removed_chars long"
)


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 10, min_words: int = 24
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_chars``.

    The first occurrence, ordered by integer doc_id and then position, is kept. Spans are end-exclusive
    code point offsets into the original text. Duplicates shorter than ``min_words`` words are never
    removed. Duplicates longer than ``min_words + 2 * window + 6`` whitespace-delimited words (50 by
    default) are always removed in full.

    No rows are dropped: a copy of an earlier document becomes empty. Null and short texts are left
    unchanged. Rows with the same id and text count as one occurrence and get the same result. Null ids
    sort last, and different texts with the same id are ordered by hash.

    Duplicates within a batch are resolved map-side to limit skew: a hot passage sends only one row per
    batch to its digest's partition. Texts are joined to their matches, then their spans, on the same key.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    key_cols = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias(
        "id"
    ), F.hash("text").alias("version")

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_chunk_batch(batch, window, min_words)
            for batch in batches
            if len(batch)
        )

    def refine_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _build_ngram_batch(batch, window, min_words)
            yield _get_repeated_chunk_spans(batch)

    chunks_df = _mark_duplicates_across_batches(
        docs_df.select(*key_cols, text_or_empty().alias("text")).mapInArrow(
            generate_chunks, _CHUNKS_SCHEMA
        )
    )
    matches_df = _collect_spans_by_text(chunks_df.filter(F.col("state") != _SINGLE))
    matched_docs_df = with_lookup(
        docs_df,
        F.struct(*key_cols),
        matches_df,
        lambda entry: F.struct(entry["spans"].alias("spans")),
    )
    matched_docs_df = matched_docs_df.filter(F.col("spans").isNotNull()).select(
        *key_cols, text_or_empty().alias("text"), "spans"
    )
    spans_df = _collect_spans_by_text(
        _mark_duplicates_across_batches(
            matched_docs_df.mapInArrow(refine_matches, _CHUNKS_SCHEMA)
        ).filter(F.col("state") == _REPEAT)
    )
    remove_spans_udf = make_batched_udf(
        docs_df.sparkSession, _remove_spans, _CLEANED_SCHEMA
    )

    def clean_text(entry: Column) -> Column:
        return remove_spans_udf(
            F.when(F.col("text").isNotNull(), text_or_empty()), entry["spans"]
        )

    return with_lookup(docs_df, F.struct(*key_cols), spans_df, clean_text)


def _mark_duplicates_across_batches(chunks_df: DataFrame) -> DataFrame:
    """Add each span's ``state`` after comparing digests across all batches."""
    start = F.shiftright("span", 32)
    digest_window = Window.partitionBy("digest").orderBy("id", "version", "start")
    position = F.struct("id", "version", "start")
    has_earlier = F.rank().over(digest_window) > 1
    has_later = F.lead(position).over(digest_window) != position
    state = F.greatest(
        F.col("span") % 4, F.when(has_earlier, _REPEAT).when(has_later, _RECURS)
    )
    return (
        chunks_df.repartition("digest")
        .withColumn("start", start)
        .withColumn("state", state)
    )


def _collect_spans_by_text(chunks_df: DataFrame) -> DataFrame:
    spans_df = chunks_df.select(
        "id",
        "version",
        (F.col("span") - F.col("span") % 4 + F.col("state")).alias("span"),
    )
    # A text's spans are spread across all partitions, so map-side aggregation would only increase the shuffle size.
    grouped = spans_df.repartition("id", "version").groupBy("id", "version")
    collected_df = grouped.agg(F.sort_array(F.collect_set("span")).alias("spans"))
    return collected_df.select(F.struct("id", "version").alias("key"), "spans")


def gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 1) + GEAR[character]`` at each character by recursive doubling."""
    hashes = mix64(np.arange(code_points.max() + 1)).astype(np.uint16)[code_points]
    shift = 1
    while shift < _GEAR_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def chunk_digests(texts: Sequence[str], window: int, min_words: int) -> np.ndarray:
    """Return one column per chunk with four rows: digest, text index, and the hashed span's start and end."""
    code_points, offsets = to_code_points(texts, gap=_GEAR_BITS)
    word_starts, word_ends = _word_bounds(code_points)
    word_offsets = np.searchsorted(word_starts, offsets)
    word_to_text = offsets_to_parent_indices(word_offsets)
    boundaries = _find_chunk_boundaries(
        gear_hashes(code_points)[word_starts - 1], word_offsets, word_to_text, window
    )

    start_idx = boundaries[:-1][
        boundaries[:-1] + min_words <= word_offsets[word_to_text[boundaries[:-1]] + 1]
    ]
    end_idx = boundaries[np.searchsorted(boundaries, start_idx + min_words)]
    # A text's trailing chunks are too short for their own digest, so combine them with the last chunk that has one.
    tail_idx = start_idx[run_start_mask(word_to_text[start_idx][::-1])[::-1]]
    start_idx = np.append(start_idx, tail_idx)
    end_idx = np.append(end_idx, word_offsets[word_to_text[tail_idx] + 1])

    start = word_starts[start_idx]
    end = word_ends[end_idx - 1]
    text_idx = word_to_text[start_idx]
    digests = span_hashes(code_points, start, end).view(np.int64)
    return np.stack(
        [digests, text_idx, start - offsets[text_idx], end - offsets[text_idx]]
    )


def _ngram_digests(
    texts: Sequence[str], matches: pa.ListArray, window: int, min_words: int
) -> np.ndarray:
    """Return the :func:`chunk_digests` rows plus a state for each ``min_words``-word n-gram in or near a match."""
    code_points, offsets = to_code_points(texts)
    word_starts, word_ends = _word_bounds(code_points)
    word_offsets = np.searchsorted(word_starts, offsets)
    text_idx, start, end, state = _unpack_spans(matches)
    is_duplicate = state == _REPEAT
    start_idx, end_idx = np.searchsorted(word_starts, offsets[text_idx] + [start, end])

    # A passage extending beyond this many words would contain another matching chunk.
    margin = window + max(window, _GEAR_BITS)
    low = np.maximum(start_idx - margin, word_offsets[text_idx])
    high = np.minimum(end_idx + margin, word_offsets[text_idx + 1]) - min_words + 1
    # Skip n-grams inside a duplicate chunk: they are removed anyway, and its first occurrence represents them.
    in_duplicate_chunk = _coverage_mask(
        start_idx[is_duplicate], end_idx[is_duplicate] - min_words + 1, len(word_starts)
    )
    start_idx = np.flatnonzero(
        _coverage_mask(low, high, len(word_starts)) & ~in_duplicate_chunk
    )
    # An n-gram spanning two duplicate chunks is also removed, but may be the first occurrence of one in another text.
    text_idx, start, end = _merge_overlapping_spans(
        text_idx[is_duplicate], start[is_duplicate], end[is_duplicate]
    )
    low, high = np.searchsorted(word_starts, offsets[text_idx] + [start, end])
    state = np.where(
        _coverage_mask(low, high - min_words + 1, len(word_starts))[start_idx],
        _COVERED,
        _SINGLE,
    )

    start = word_starts[start_idx]
    end = word_ends[start_idx + min_words - 1]
    text_idx = offsets_to_parent_indices(word_offsets)[start_idx]
    digests = span_hashes(code_points, start, end).view(np.int64)
    return np.stack(
        [digests, text_idx, start - offsets[text_idx], end - offsets[text_idx], state]
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = character_mask(code_points, is_not_space)
    continues_word = in_word[:-1] & in_word[1:]
    for low, high in _UNSPACED_SCRIPTS:
        continues_word &= (code_points[1:] < low) | (code_points[1:] > high)
    return (
        np.flatnonzero(in_word[1:] & ~continues_word) + 1,
        np.flatnonzero(in_word[:-1] & ~continues_word) + 1,
    )


def _find_chunk_boundaries(
    hashes: np.ndarray, word_offsets: np.ndarray, word_to_text: np.ndarray, window: int
) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count."""
    num_windows = max(len(hashes) - window + 1, 0)
    indexed_hashes = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    window_minima = np.minimum.reduce(
        [indexed_hashes[shift : shift + num_windows] for shift in range(window)]
    )
    within_text = word_to_text[:num_windows] == word_to_text[window - 1 :]
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[window_minima[within_text] & 0xFFFFFFFF] = True
    is_boundary[word_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_chunk_batch(
    batch: pa.RecordBatch, window: int, min_words: int
) -> pa.RecordBatch:
    def compute_digests(sub_batch: pa.RecordBatch) -> np.ndarray:
        chunks = chunk_digests(sub_batch["text"].to_pylist(), window, min_words)
        return np.vstack([chunks, np.full(chunks.shape[1], _SINGLE)])

    return _mark_duplicates_within_batch(batch, compute_digests)


def _build_ngram_batch(
    batch: pa.RecordBatch, window: int, min_words: int
) -> pa.RecordBatch:
    return _mark_duplicates_within_batch(
        batch,
        lambda sub_batch: _ngram_digests(
            sub_batch["text"].to_pylist(), sub_batch["spans"], window, min_words
        ),
    )


def _mark_duplicates_within_batch(
    batch: pa.RecordBatch, compute_digests: Callable[[pa.RecordBatch], np.ndarray]
) -> pa.RecordBatch:
    """Compute a batch's span digests and mark the duplicates among them."""
    slice_chunks = []
    for row_slice in iter_slices(batch["text"]):
        digest, text_idx, start, end, state = compute_digests(batch[row_slice])
        key_cols = (
            batch[name].to_numpy()[row_slice][text_idx] for name in ("id", "version")
        )
        slice_chunks.append(np.stack([digest, *key_cols, start, end, state]))
    chunks = np.concatenate(slice_chunks, axis=1)
    chunks = chunks[:, np.lexsort(chunks[3::-1])]
    *chunks, state = chunks[:, run_start_mask(*chunks)]

    is_duplicate = ~run_start_mask(chunks[0])
    state = np.maximum(
        state,
        np.select(
            [is_duplicate, np.roll(is_duplicate, -1)], [_REPEAT, _RECURS], _SINGLE
        ),
    )
    keep_mask = ~is_duplicate | (state != _COVERED)
    return _build_span_batch(*(column[keep_mask] for column in (*chunks, state)))


def _get_repeated_chunk_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the merged spans of the duplicate chunks in each text's matches."""
    *matches, state = _unpack_spans(batch["spans"])
    text_idx, start, end = _merge_overlapping_spans(
        *(column[state == _REPEAT] for column in matches)
    )
    key_cols = (batch[name].to_numpy()[text_idx] for name in ("id", "version"))
    return _build_span_batch(
        *np.stack(
            [
                np.zeros_like(text_idx),
                *key_cols,
                start,
                end,
                np.full_like(text_idx, _REPEAT),
            ]
        )
    )


def _build_span_batch(*columns: np.ndarray) -> pa.RecordBatch:
    digest, doc_id, version, start, end, state = columns
    # Known duplicates need no further comparison, so key them by a hash of their position to avoid skew.
    position_hash = mix64(mix64(doc_id).view(np.int64) ^ (version << 32 | start)).view(
        np.int64
    )
    digest = np.where(state == _REPEAT, position_hash, digest)
    span = start << 32 | (end - start) << 2 | state
    batch = pa.record_batch(
        {
            "id": doc_id,
            "version": version.astype(np.int32),
            "digest": digest,
            "span": span,
        }
    )
    # Sort by document and position for better compression.
    return batch.take(np.lexsort([start, doc_id]))


def _unpack_spans(
    spans: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start, end and state of each packed span."""
    text_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    packed = spans.flatten().to_numpy()
    starts = packed >> 32
    return text_indices, starts, starts + ((packed & 0xFFFFFFFF) >> 2), packed & 3


def _merge_overlapping_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = (text_indices << 32) + starts
    ends = (text_indices << 32) + ends
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = starts > np.append(-1, running_max_end)[:-1]
    return (
        text_indices[is_new_span],
        starts[is_new_span].astype(np.int32),
        running_max_end[np.roll(is_new_span, -1)].astype(np.int32),
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge overlapping spans and remove them from each text. Spans must be sorted."""
    text_indices, starts, ends = _merge_overlapping_spans(*_unpack_spans(spans)[:3])
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    cleaned = texts.to_pylist()
    for text_idx in np.unique(text_indices):
        text, span_slice = cleaned[text_idx], slice(
            offsets[text_idx], offsets[text_idx + 1]
        )
        retained_ranges = zip(
            [0, *ends[span_slice]], [*starts[span_slice], len(text)], strict=True
        )
        cleaned[text_idx] = "".join(text[start:end] for start, end in retained_ranges)
    removed_spans = to_list_array(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    removed_chars = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.string()), removed_spans, removed_chars],
        ["text", "removed_spans", "removed_chars"],
    )
