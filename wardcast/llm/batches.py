"""NumPy utilities for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20
# The odd integer closest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def iter_chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``chunk_size`` bytes or list elements to bound task memory use.

    Values are never split, so a slice may exceed ``chunk_size`` by up to the size of its last value.
    """
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // chunk_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all lists and their offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def reduce_over_runs(
    reducer: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for each of its elements. Runs must be non-empty."""
    return np.repeat(reducer.reduceat(values, offsets[:-1]), np.diff(offsets))


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """View the eight bytes at each position as a big-endian uint64, preserving sort order. The end is zero-padded."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> 29
    return values
