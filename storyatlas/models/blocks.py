"""The article-term matrix, stored as a DataFrame of sparse blocks that tasks process with NumPy."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, monotonically_increasing_id, struct

from storyatlas.execution import (
    materialize,
    register_pickle_by_value,
    prevent_broadcast,
)
from storyatlas.operators.bags import count_terms, find_term_positions
from storyatlas.operators.terms import Corpus
from storyatlas.operators.tree_sum import Batches

register_pickle_by_value(__name__)

# Buffer bags of words up to this size to amortize the per-block cost of listing and looking up terms.
_BAG_BYTES_PER_BLOCK = 16 * 1024 * 1024


@dataclass(frozen=True)
class Block:
    """Term weights for a group of articles in compressed sparse row (CSR) format, with no empty rows.

    Attributes:
        ids: the article IDs.
        terms: the distinct terms in this block.
        sizes: the number of entries per article.
        columns: each entry's index into ``terms``. An article's entries are sorted by term.
        weights: each entry's value.
        term_numbers: each term's index in the sorted vocabulary, if available.
    """

    ids: pa.Array
    terms: pa.Array
    sizes: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    term_numbers: np.ndarray | None = None

    @classmethod
    def counted(cls, bags: pa.RecordBatch) -> "Block":
        """Build a block from ``article_id, terms`` bags, with sorted terms and term counts as the weights."""
        terms, row_indices, columns, counts = count_terms(bags["terms"])
        non_empty_rows, sizes = np.unique(row_indices, return_counts=True)
        return cls(
            bags["article_id"].take(non_empty_rows), terms, sizes, columns, counts
        )

    def narrowed(self, terms: np.ndarray) -> "Block":
        """Filter the block by the boolean mask ``terms``, dropping articles left with no entries."""
        entry_mask = terms[self.columns]
        sizes = self.by_article(entry_mask.astype(np.intp))
        columns = (np.cumsum(terms) - 1)[self.columns[entry_mask]]
        ids = self.ids.filter(sizes > 0)
        return Block(
            ids,
            self.terms.filter(terms),
            sizes[sizes > 0],
            columns,
            self.weights[entry_mask],
        )

    def by_article(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by article along the last axis."""
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes, axis=-1)

    def by_term(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by term."""
        return np.bincount(self.columns, values, len(self.terms))

    def project(self, factors: np.ndarray) -> np.ndarray:
        """Multiply by a topic-term matrix and return a topic-article matrix."""
        return np.stack(
            [self.by_article(self.weights * topic[self.columns]) for topic in factors]
        )

    def project_back(self, topic_weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Multiply per-entry ``values`` by a topic-article matrix and return a topic-term matrix."""
        return np.stack(
            [
                self.by_term(values * np.repeat(topic, self.sizes))
                for topic in topic_weights
            ]
        )


def to_blocks(corpus: Corpus) -> DataFrame:
    """Materialize the corpus as L2-normalized TF-IDF vectors, with one row per block of articles.

    If the vocabulary can be broadcast, each task computes its weights locally without a shuffle.
    """
    if vocabulary := corpus.vocabulary.broadcast():
        input_df = corpus.bags

        def pack_partition(batches: Batches) -> Batches:
            for block in _counted(batches):
                positions = find_term_positions(block.terms, vocabulary.value["term"])
                term_ids = positions[positions >= 0]
                yield from _pack_block(
                    block.narrowed(positions >= 0),
                    vocabulary.value["idf"].to_numpy()[term_ids],
                    term_ids,
                )

    else:
        input_df = look_up_terms(
            corpus.bags, corpus.vocabulary.terms.select("term", "idf")
        )

        def pack_partition(batches: Batches) -> Batches:
            for block, matches in iter_lookup_results(batches):
                yield from _pack_block(block, matches.field("idf").to_numpy())

    return _materialize_blocks(
        input_df.mapInArrow(pack_partition, _build_block_schema(corpus.bags))
    )


def look_up_terms(bags: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Pack ``article_id, terms`` bags into term count blocks and attach the matching lookup rows to each block.

    The lookup table can be any size but must be unique on ``term``. Terms are shuffled once per block to avoid skew.
    """

    def pack_partition(batches: Batches) -> Batches:
        for block in _counted(batches):
            yield from _pack_block(block)

    blocks = _materialize_blocks(
        bags.mapInArrow(pack_partition, _build_block_schema(bags))
    )
    matches_df = (
        blocks.selectExpr("block_id", "posexplode(terms) AS (position, term)")
        .join(prevent_broadcast(lookup_df), "term")
        .groupBy("block_id")
        .agg(
            collect_list(struct("position", *lookup_df.drop("term").columns)).alias(
                "found"
            )
        )
    )
    return blocks.join(prevent_broadcast(matches_df), "block_id")


def iter_lookup_results(batches: Batches) -> Iterator[tuple[Block, pa.StructArray]]:
    """Yield each block from :func:`look_up_terms`, filtered to its matched terms, with their lookup rows."""
    for batch in batches:
        for row in range(len(batch)):
            block = unpack_block(batch, row)
            matches = batch["found"][row].values
            positions = matches.field("position").to_numpy()
            is_matched = np.bincount(positions, minlength=len(block.terms)) > 0
            yield block.narrowed(is_matched), matches.take(np.argsort(positions))


def _counted(bags: Batches) -> Iterator[Block]:
    buffer, buffered_bytes = [], 0
    for batch in bags:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BAG_BYTES_PER_BLOCK:
            yield Block.counted(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield Block.counted(pa.concat_batches(buffer))


def _build_block_schema(bags: DataFrame) -> str:
    binary_fields = "sizes binary, columns binary, counts binary, weights binary, term_numbers binary"
    return f"ids array<{bags.schema['article_id'].dataType.simpleString()}>, terms array<string>, {binary_fields}"


def _materialize_blocks(packed_df: DataFrame) -> DataFrame:
    return materialize(packed_df.withColumn("block_id", monotonically_increasing_id()))


def _compress_array(values: np.ndarray) -> bytes:
    """Compress with zstd, since Spark's fast shuffle and checkpoint codec compresses these arrays poorly."""
    return pa.compress(values.tobytes(), "zstd", asbytes=True) + values.nbytes.to_bytes(
        8
    )


def _decompress_array(payload: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(payload[:-8], int.from_bytes(payload[-8:]), "zstd"), dtype
    )


def _pack_integers(values: Iterable[int]) -> bytes:
    """Encode integers in the narrowest unsigned type, split into byte planes so the high bytes compress well."""
    values = np.asarray(values, np.intp)
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return _compress_array(
        values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    ) + bytes([width])


def _unpack_integers(payload: bytes) -> np.ndarray:
    byte_planes = _decompress_array(payload[:-1], np.uint8).reshape(payload[-1], -1)
    return (
        np.stack(byte_planes, axis=1).ravel().view(f"<u{payload[-1]}").astype(np.intp)
    )


def _pack_block(
    block: Block, term_weights: Iterable[float] = (), term_ids: Iterable[int] = ()
) -> Batches:
    """Serialize a term count block to one row, or none if it is empty. Weights are stored per term, not per entry.

    Column indices mostly increase, so they are delta-encoded modulo the number of terms.
    """
    if len(block.ids):
        yield pa.record_batch(
            {
                "ids": split_into_lists(block.ids, [len(block.ids)]),
                "terms": split_into_lists(block.terms, [len(block.terms)]),
                "sizes": [_pack_integers(block.sizes)],
                "columns": [
                    _pack_integers(np.diff(block.columns, prepend=0) % len(block.terms))
                ],
                "counts": [_pack_integers(block.weights)],
                "weights": [_compress_array(np.asarray(term_weights, np.float64))],
                "term_numbers": [_pack_integers(term_ids)],
            }
        )


def unpack_block(batch: pa.RecordBatch, row: int) -> Block:
    """Deserialize one row to a block of L2-normalized vectors if it has term weights, or raw counts otherwise."""
    ids = batch["ids"][row].values
    terms = batch["terms"][row].values
    sizes, deltas, weights, term_ids = (
        _unpack_integers(batch[name][row].as_py())
        for name in ("sizes", "columns", "counts", "term_numbers")
    )
    columns = np.cumsum(deltas) % len(terms)
    if len(
        term_weights := _decompress_array(batch["weights"][row].as_py(), np.float64)
    ):
        tfidf = weights * term_weights[columns]
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        weights = tfidf / np.sqrt(np.bincount(row_indices, tfidf * tfidf))[row_indices]
    return Block(
        ids, terms, sizes, columns, weights, term_ids if len(term_ids) else None
    )


def split_into_lists(values: pa.Array, sizes: Iterable[int]) -> pa.ListArray:
    """Split an array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per column."""
    return split_into_lists(
        pa.array(matrix.T.ravel(), pa.float64()),
        np.full(matrix.shape[1], matrix.shape[0]),
    )


def lists_to_matrix(lists: pa.Array, num_rows: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Inverse of :func:`matrix_to_lists`."""
    return np.ascontiguousarray(lists.flatten().to_numpy().reshape(-1, num_rows).T)
