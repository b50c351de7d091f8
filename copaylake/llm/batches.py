"""Helpers for running vectorized code on size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text processed per slice. Hashing allocates arrays roughly 40 times this size.
SLICE_BYTES = 2**19
# Spark's default suits narrow rows. With whole documents, each task would hold several copies of a 64 MB batch.
BATCH_BYTES = 2**22
# Encoding each distinct word once is most effective on large inputs, so a whole batch fits in one slice.
WORD_SLICE_BYTES = 2 * BATCH_BYTES

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of strings or lists totaling about ``slice_size`` bytes or elements, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    # Add a fixed overhead per value, since even short values produce their own output.
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + 32, dtype=np.int64) // slice_size
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_batched_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that slices all arguments by :func:`iter_slices` of the first."""
    limit_arrow_batch_size(spark)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = iter_slices(arrays[0], slice_size)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    # Mark as nondeterministic so the optimizer doesn't repeat the call in every filter and column that uses it.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and rows that differ from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def encode_by_word(
    texts: pa.Array,
    boundary_table: np.ndarray,
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Encode texts as token IDs, passing each distinct word to ``encode_words`` only once.

    Words are split between adjacent bytes for which the square lookup ``boundary_table`` is true.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    encoded = encode_words(words.dictionary).take(words.indices)
    return to_list_array(
        encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)], encoded.values
    )
