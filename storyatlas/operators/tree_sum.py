"""Sum per-task NumPy arrays using tree aggregation to bound memory use on the driver and executors."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from storyatlas.execution import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterable[pa.RecordBatch]
PartialSumsFunction = Callable[[Batches], Iterator[list[np.ndarray]]]

_GATHER_BYTES = 256 * 1024 * 1024


def _fan_in(part_bytes: int) -> int:
    """Return the maximum number of partial sums to merge in one task or on the driver."""
    return max(4, min(_GATHER_BYTES // max(part_bytes, 1), 1024))


def _sum_array_lists(
    partial_sums: Iterable[list[np.ndarray]],
) -> list[np.ndarray] | None:
    total = None
    for partial_sum in partial_sums:
        total = (
            partial_sum
            if total is None
            else [a + b for a, b in zip(total, partial_sum)]
        )
    return total


def _pack_nonzero_columns(array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask of the array's nonzero columns, and those columns."""
    nonzero_mask = array.any(axis=tuple(range(array.ndim - 1)))
    return nonzero_mask, array[..., nonzero_mask]


def _unpack_nonzero_columns(
    nonzero_mask: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    array = np.zeros((*columns.shape[:-1], len(nonzero_mask)), columns.dtype)
    array[..., nonzero_mask] = columns
    return array


def serialize_part(arrays: list[np.ndarray]) -> bytes:
    """Serialize a list of arrays for a ``part`` column. All-zero columns take almost no space."""
    return pickle.dumps([_pack_nonzero_columns(array) for array in arrays])


def _deserialize_parts(batches: Batches) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for part in batch["part"]:
            yield [
                _unpack_nonzero_columns(*packed_array)
                for packed_array in pickle.loads(part.as_buffer())
            ]


def _sum_each_partition(
    df: DataFrame, compute_partial_sums: PartialSumsFunction
) -> DataFrame:
    def sum_partition(batches: Batches) -> Batches:
        if total := _sum_array_lists(compute_partial_sums(batches)):
            yield pa.record_batch({"part": [serialize_part(total)]})

    return df.mapInArrow(sum_partition, "part binary")


def tree_sum(
    df: DataFrame,
    compute_partial_sums: PartialSumsFunction,
    part_bytes: int,
    total_bytes: int | None = None,
) -> list[np.ndarray] | None:
    """Sum the array lists that ``compute_partial_sums`` yields for each partition of a materialized DataFrame.

    ``part_bytes``, the approximate size of one list, determines the tree depth. The partition sums are collected
    directly if their combined size, ``total_bytes``, is known to be small. Returns ``None`` if no list is yielded.
    """
    partial_sums = _sum_each_partition(df, compute_partial_sums)
    num_partitions = (
        df.rdd.getNumPartitions()
        if total_bytes is None or total_bytes > _GATHER_BYTES
        else 1
    )
    while num_partitions > _fan_in(part_bytes):
        num_partitions = math.ceil(num_partitions / _fan_in(part_bytes))
        partial_sums = _sum_each_partition(
            partial_sums.repartition(num_partitions, spark_partition_id()),
            _deserialize_parts,
        )
    return _sum_array_lists(_deserialize_parts(partial_sums.toArrow().to_batches()))


def sum_parts(df: DataFrame, part_bytes: int) -> list[np.ndarray] | None:
    """Sum the :func:`serialize_part` values in the ``part`` column of a materialized DataFrame, without a shuffle."""
    return tree_sum(
        df.select("part").dropna().coalesce(_fan_in(part_bytes)),
        _deserialize_parts,
        part_bytes,
    )
