"""Convert texts to shingle sets that are globally ordered by corpus frequency, rarest first.

Distinct texts are hash-partitioned into blocks of a few megabytes. Each block packs its distinct shingles and
their local counts and shuffles them to buckets for aggregation. Totals are returned only for shingles that
occur in more than one text. Even the most frequent shingle therefore costs one entry per block, and shingles
that occur once (the vast majority) are shuffled as four-byte keys and never sent back.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode_outer,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from storyatlas.llm.shingles import build_shingle_sets

register_pickle_by_value(__name__)

_BLOCKS_PER_BUCKET = 2
_BLOCKS_PER_PARTITION = 2
# Shingles are counted by bucket plus this many additional hash bits. A collision overestimates the
# frequency of both shingles, which adds a little work but never causes a missed match.
_KEY_BITS = np.uint64(32)
# Per-block counts saturate at this value. They only order the shingles, and any global order gives the same matches.
_MAX_COUNT_PER_BLOCK = np.iinfo(np.uint8).max


def text_key(text: Column | str) -> Column:
    """Return a 16-byte digest that identifies the text."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def build_ordered_sets(
    texts: DataFrame,
    total_bytes: int,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int,
) -> DataFrame:
    """Return ``text_key, size, set_key, shared`` for each distinct ``text``. ``total_bytes`` is the total text size.

    ``shared`` holds the hashes of the shingles that also occur in other texts, rarest first. It and ``set_key``
    are null if too few are shared to reach the threshold. Texts have the same ``set_key`` if they match each
    other and differ only in shingles that occur in no other text, which means they have the same matches.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        total_bytes // block_bytes + 1, _BLOCKS_PER_PARTITION * num_partitions
    )
    bucket_bits = (num_blocks // _BLOCKS_PER_BUCKET).bit_length()
    blocks = (
        texts.groupBy(pmod(xxhash64("text"), lit(num_blocks)).alias("block"))
        .agg(collect_set("text").alias("texts"))
        .select("block", explode_outer("texts").alias("text"))
        .withColumn("text_key", text_key("text"))
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, shingle_size, bucket_bits)

    def order_sets(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _order_sets(block, totals, shingle_size, bucket_bits, threshold)

    packed_schema = "asker bigint, bucket bigint, keys binary, counts binary"
    totals = (
        blocks.groupBy("block")
        .applyInArrow(count_shingles, packed_schema)
        .groupBy("bucket")
        .applyInArrow(_aggregate_counts, packed_schema)
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("asker"))
        .applyInArrow(
            order_sets,
            "text_key binary, size bigint, set_key binary, shared array<bigint>",
        )
    )


def _counting_keys(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    return shingles >> (_KEY_BITS - np.uint64(bucket_bits))


def _pack_counts(
    block_ids: np.ndarray, buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same source block (``asker``) and bucket into one row."""
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (block_ids[1:] != block_ids[:-1]) | (buckets[1:] != buckets[:-1])
    offsets = np.append(np.flatnonzero(is_first), len(keys))
    keys, counts = (
        to_binary_array(values.view(np.uint8), offsets * values.itemsize)
        for values in (keys, counts)
    )
    return pa.table(
        {
            "asker": block_ids[is_first],
            "bucket": buckets[is_first],
            "keys": keys,
            "counts": counts,
        }
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(column.combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _count_block_shingles(
    block: pa.Table, shingle_size: int, bucket_bits: int
) -> pa.Table:
    shingles, _ = build_shingle_sets(block["text"], shingle_size)
    keys, counts = np.unique(_counting_keys(shingles, bucket_bits), return_counts=True)
    block_ids = np.full(len(keys), block["block"][0].as_py())
    buckets = (keys >> _KEY_BITS).astype(np.int64)
    return _pack_counts(
        block_ids,
        buckets,
        keys.astype(np.uint32),
        np.minimum(counts, _MAX_COUNT_PER_BLOCK).astype(np.uint8),
    )


def _aggregate_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return, for each source block, the totals of its keys that occur more than once."""
    (keys, lengths), (counts, _) = _unpack(bucket["keys"], np.uint32), _unpack(
        bucket["counts"], np.uint8
    )
    order = _fast_argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    totals = np.empty(len(keys), np.uint32)
    sums = np.minimum(
        np.add.reduceat(counts[order], starts, dtype=np.int64), np.iinfo(np.uint32).max
    )
    totals[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    is_shared = totals > 1
    block_ids = np.repeat(np.asarray(bucket["asker"]), lengths)[is_shared]
    return _pack_counts(
        block_ids,
        np.full(len(block_ids), bucket["bucket"][0].as_py()),
        keys[is_shared],
        totals[is_shared],
    )


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 32-bit keys by sorting packed key-index pairs, which is several times faster than ``np.argsort``."""
    return np.sort(
        keys.astype(np.uint64) << _KEY_BITS | np.arange(len(keys), dtype=np.uint64)
    ).astype(np.uint32)


def _order_sets(
    block: pa.Table,
    totals: pa.Table,
    shingle_size: int,
    bucket_bits: int,
    threshold: Fraction,
) -> pa.Table:
    shingles, sizes = build_shingle_sets(block["text"], shingle_size)
    (keys, lengths), (counts, _) = _unpack(totals["keys"], np.uint32), _unpack(
        totals["counts"], np.uint32
    )
    shared_keys = (
        np.repeat(np.asarray(totals["bucket"]), lengths).astype(np.uint64) << _KEY_BITS
        | keys
    )
    key_indices = pc.index_in(
        _counting_keys(shingles, bucket_bits), pa.array(shared_keys)
    )
    is_shared = np.asarray(key_indices.is_valid())
    shingles, text_indices, counts = (
        shingles[is_shared],
        lengths_to_parent_indices(sizes)[is_shared],
        counts[np.asarray(key_indices.drop_null())],
    )
    shared_sizes = np.bincount(text_indices, minlength=len(sizes))
    can_match = (sizes > 0) & (
        shared_sizes * threshold.denominator >= sizes * threshold.numerator
    )
    can_share_set_key = (
        shared_sizes * threshold.denominator
        >= (2 * sizes - shared_sizes) * threshold.numerator
    )
    shingles, text_indices, counts = (
        values[can_match[text_indices]] for values in (shingles, text_indices, counts)
    )
    shingles = shingles[np.lexsort((shingles, counts, text_indices))].view(np.int64)
    offsets = lengths_to_offsets(shared_sizes * can_match)
    set_keys = block["text_key"].to_pylist()
    for i in np.flatnonzero(can_match & can_share_set_key):
        set_keys[i] = xxhash.xxh3_128_digest(
            shingles[offsets[i] : offsets[i + 1]].tobytes(), int(sizes[i])
        )
    return pa.table(
        {
            "text_key": block["text_key"],
            "size": sizes,
            "set_key": pa.array(set_keys, pa.binary(), mask=~can_match),
            "shared": pc.if_else(can_match, to_list_array(shingles, offsets), None),
        }
    )
