"""Helpers for running NumPy code over Arrow text batches in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowwarden.session import ship_package

BLOCK_BYTES = 2 * 2**20
# Per-row overhead counted towards the block size, which bounds the row count when texts are short.
_ROW_BYTES = 256


def map_texts(
    func: Callable[[pa.Array], pa.Array], texts: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to blocks of UTF-8 encoded texts, treating nulls as empty strings."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for _, block in iter_text_blocks(batch)])

    texts = F.col(texts) if isinstance(texts, str) else texts
    return map_batches(process_batch, return_type, texts.cast("string"))


def map_batches(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one array per input column."""
    ship_package(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Yield ``(row slice, texts)`` for consecutive blocks of about ``BLOCK_BYTES``. Texts are never split."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    cumulative_bytes = flatten_binary(texts)[1] + _ROW_BYTES * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = min(
            len(texts),
            int(
                np.searchsorted(cumulative_bytes, cumulative_bytes[start] + BLOCK_BYTES)
            ),
        )
        yield slice(start, stop), texts[start:stop]
        start = stop
        if start < len(texts):
            # Otherwise Arrow's allocator retains the peak memory of each kind of block for the worker's lifetime.
            pa.default_memory_pool().release_unused()


def flatten_binary(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in ``values`` and the offsets that delimit each value."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert each row of ``matrix`` to a binary value."""
    n_rows, n_cols = matrix.shape
    return to_binary_array(matrix.ravel(), np.arange(n_rows + 1) * n_cols).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of ``lists``, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
