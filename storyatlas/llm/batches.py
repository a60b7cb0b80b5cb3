"""Helpers for processing Arrow batches inside tasks: ragged array utilities and memory-bounded batching."""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from storyatlas.execution import register_pickle_by_value

register_pickle_by_value(__name__)

Kernel = Callable[[pa.Array], pa.Array]

_MEMO_BYTES = 24 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flattened element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def character_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the final end offset."""
    return np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_in_batches(
    column: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    max_size: int,
) -> Column:
    """Apply a kernel to a non-null column, in batches of ``max_size`` text bytes or list elements.

    Each task calls ``kernel_factory`` once, so a kernel can keep state across batches.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for row_slice in iter_batch_slices(np.asarray(sizes), max_size):
                yield kernel(batch[row_slice])
        # Python workers are reused, so free the kernel's memory before tasks from other jobs run.
        del kernel
        gc.collect()
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)(column)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


class MemoizedKernel:
    """Calls a kernel only on distinct, uncached values. No new results are cached once the cache is full."""

    def __init__(self, kernel: Kernel) -> None:
        self._kernel = kernel
        self._keys: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, keys: pa.Array) -> pa.Array:
        num_cached = sum(map(len, self._keys))
        encoded = pa.concat_arrays([*self._keys, keys]).dictionary_encode()
        results = pa.concat_arrays(
            [*self._results, self._kernel(encoded.dictionary[num_cached:])]
        )
        if encoded.dictionary.nbytes + results.nbytes <= _MEMO_BYTES:
            self._keys, self._results = [encoded.dictionary], [results]
        return results.take(encoded.indices[num_cached:])
