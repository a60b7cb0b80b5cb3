"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

Nearby vectors rank a fixed set of pivots in nearly the same order (Amato, Gennaro and Savino, "MI-File:
using inverted files for scalable approximate similarity search", 2014). Each vector has a posting, with the
pivot's rank, in the inverted files of its nearest pivots. A query reads the files of its own nearest
pivots, ranks the vectors by Spearman's footrule, and computes exact distances only for the top candidates.

The index is a table of bounded-size segments, each with its own inverted files. Vectors with the same nearest
pivot form a Voronoi cell. Cells are packed into segments sequentially, keeping nearby cells adjacent, and a large cell
spans many segments. A query probes the segments of its nearest pivots first, then more while its results improve.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    every,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from storyatlas.execution import (
    materialize,
    register_pickle_by_value,
    prevent_broadcast,
)
from storyatlas.llm.batches import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from storyatlas.operators.lookup import Lookup

register_pickle_by_value(__name__)

SEGMENT_SCHEMA = (
    "segment bigint, ids array<bigint>, components array<double>, vector_offsets array<bigint>, "
    "file_offsets array<bigint>, posted_rows array<int>, posted_ranks array<smallint>"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLE_PER_PIVOT = 4
_BATCH_ROWS = 2_048
_MIN_WAVE_SIZE_PER_NEIGHBOUR = 5
_MIN_SEGMENTS_PER_WAVE = 4

Vectors = pa.Array | pa.ChunkedArray


@dataclass(frozen=True, eq=False)
class Pivots:
    """The pivot vectors and the number of nearest pivots (``depth``) used to represent a vector."""

    points: np.ndarray
    depth: int

    def permutations(self, vectors: Vectors, depth: int | None = None) -> np.ndarray:
        """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
        depth, orders = depth or self.depth, []
        for scores in self._remoteness(vectors):
            nearest = np.argpartition(scores, depth - 1, axis=1)[:, :depth]
            orders.append(
                np.take_along_axis(
                    nearest, np.take_along_axis(scores, nearest, 1).argsort(axis=1), 1
                )
            )
        return np.concatenate(orders, dtype=np.int32)

    def cells(self, vectors: Vectors) -> np.ndarray:
        """Return the index of each vector's nearest pivot."""
        return np.concatenate(
            [scores.argmin(axis=1) for scores in self._remoteness(vectors)]
        )

    def _remoteness(self, vectors: Vectors) -> Iterator[np.ndarray]:
        """Yield batches of scores that rank the pivots by distance from each vector.

        Shorter vectors are zero-padded to the pivot dimension. In longer ones, components wrap around and are summed.
        """
        centre = np.median(self.points, axis=0)
        dim = self.points.shape[1]
        points = self.points - centre
        for start in range(0, len(vectors), _BATCH_ROWS):
            components, lengths = flatten_list_array(
                vectors[start : start + _BATCH_ROWS]
            )
            indices = (
                lengths_to_parent_indices(lengths) * dim
                + concat_ranges(np.zeros_like(lengths), lengths) % dim
            )
            matrix = np.bincount(indices, components, len(lengths) * dim).reshape(
                -1, dim
            )
            yield (points**2).sum(axis=1) - 2 * (matrix - centre) @ points.T


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """A segmented vector index. ``segments`` has one row per segment and can be written and read like any DataFrame.

    With vectors ordered by cell, ``cell_offsets`` gives the start of each cell, and every ``segment_rows``
    consecutive vectors form a segment.
    """

    pivots: Pivots
    segments: DataFrame
    cell_offsets: np.ndarray
    segment_rows: int

    @classmethod
    def build(
        cls,
        table: DataFrame,
        key: str = "vec_id",
        vector_col: str = "embedding",
        pivots: int = 1_024,
        depth: int = 64,
        segment_values: int = 1_000_000,
        seed: int = 0,
    ) -> Self:
        """Build an index over all valid rows. Pivots are chosen from a sample of at most four rows per pivot.

        A row is invalid if its key is null, or its vector is null, zero or has a null or non-finite component.
        Vectors may differ in length. For duplicate keys, a search uses the row nearest to the query.
        Other columns are ignored, and an empty table gives an index that returns no results.
        Each segment holds about ``segment_values`` components and postings.
        """
        valid_df = _filter_valid_vectors(table, key, vector_col)
        dim_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        dim, _ = dim_counts_df.orderBy(desc("count"), "length").first() or (0, 0)
        common_dim_df = valid_df.filter(F.size("vector") == dim)
        sample = (
            common_dim_df.orderBy(xxhash64(lit(seed), "id", "vector"))
            .limit(_SAMPLE_PER_PIVOT * pivots)
            .toArrow()
        )
        points = _sample_pivots(
            flatten_list_array(sample["vector"])[0].reshape(len(sample), dim),
            pivots,
            seed,
        )
        selected_pivots = Pivots(
            _order_by_nearest_neighbour(points), min(depth, len(points))
        )
        cell_sizes = np.zeros(len(points), np.int64)

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(selected_pivots.cells(vectors))

        cells_df = valid_df.select(
            arrow_udf(assign_cells, "bigint")("vector").alias("cell")
        )
        for cell, size in cells_df.groupBy("cell").count().collect():
            cell_sizes[cell] = size
        offsets = lengths_to_offsets(cell_sizes)
        num_rows = int(cell_sizes.sum())
        segment_rows = num_rows // (num_rows * (dim + depth) // segment_values + 1) + 1

        def assign_segments(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
            cells = selected_pivots.cells(vectors)
            # Floating-point rounding may break a tie between two pivots differently than when the cells were counted.
            positions = offsets[cells] + hashes.to_numpy() % np.maximum(
                cell_sizes[cells], 1
            )
            return pa.array(np.minimum(positions, offsets[-1] - 1) // segment_rows)

        def index_segment(segment: pa.Table) -> pa.Table:
            return _build_inverted_files(segment, selected_pivots)

        assigned_df = valid_df.withColumn(
            "segment",
            arrow_udf(assign_segments, "bigint")("vector", xxhash64("id", "vector")),
        )
        segments_df = materialize(
            assigned_df.groupBy("segment").applyInArrow(index_segment, SEGMENT_SCHEMA)
        )
        return cls(selected_pivots, segments_df, offsets, segment_rows)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        key: str = "vec_id",
        vector_col: str = "embedding",
        first_wave: float = 0.02,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours found for each valid query.

        ``score`` is the exact distance in double precision, and ties go to the smaller key. Candidates are rows with
        the same dimension as the query and a different key. If there are fewer than ``k``, all are returned. Queries
        with duplicate keys share one merged result.

        Segments are probed in waves. The first covers the nearest ``first_wave`` fraction, and each later wave doubles
        the total probed, until a wave returns candidates but none improves the result. Within a segment, candidates
        are scored in footrule order using the same doubling strategy. Neither level has a fixed limit, and
        ``first_wave=1`` gives an exact search.
        """
        pivots = self.pivots
        offsets = self.cell_offsets
        segment_rows = self.segment_rows

        def route_queries(vectors: pa.Array, visited_counts: pa.Array) -> pa.Array:
            rows = zip(
                pivots.permutations(vectors, len(pivots.points)),
                visited_counts.to_pylist(),
            )
            segment_lists = [
                _next_segments(*row, offsets, segment_rows, first_wave) for row in rows
            ]
            return pa.array(segment_lists, pa.list_(pa.int64()))

        pending_df = _filter_valid_vectors(queries_df, key, vector_col).withColumn(
            "visited", lit(0)
        )
        top_k_df = queries_df.sparkSession.createDataFrame(
            [], f"{_RESULT_SCHEMA}, rank int"
        ).limit(0)
        while not (
            pending_df := pending_df.filter(
                col("visited") < math.ceil(offsets[-1] / segment_rows)
            )
        ).isEmpty():
            routed_df = materialize(
                pending_df.withColumn(
                    "segments",
                    arrow_udf(route_queries, "array<bigint>")("vector", "visited"),
                )
            )
            top_k_df = materialize(
                _merged(top_k_df, self._probe(routed_df, k, first_wave), k)
            )
            convergence_df = top_k_df.groupBy(col("query_id").alias("id")).agg(
                expr(f"count(*) = {k} AND every(had_rivals AND NOT is_new) AS settled")
            )
            pending_df = routed_df.join(
                prevent_broadcast(convergence_df.filter("settled")), "id", "left_anti"
            )
            pending_df = pending_df.selectExpr(
                "id", "vector", "visited + size(segments) AS visited"
            )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _probe(self, routed_df: DataFrame, k: int, first_wave: float) -> DataFrame:
        """Search each query's ``segments``. To limit skew, queries are salted and hot segments replicated per salt."""
        pivots = self.pivots

        def probe_segment(segment: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_segment(segment, query_block, pivots, k, first_wave)

        probes_df = routed_df.select(
            "id", "vector", explode("segments").alias("segment")
        )
        num_blocks = ceil(count("*") / self.segment_rows).alias("blocks")
        group_keys = ["segment", "block"]
        block_counts = Lookup.measured(probes_df.groupBy("segment").agg(num_blocks))
        salted_df = block_counts.join(probes_df, segment="segment").withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )
        replicated_df = block_counts.join(self.segments, segment="segment").withColumn(
            "block", expr("explode(sequence(0L, blocks - 1))")
        )
        return (
            replicated_df.drop("blocks")
            .groupBy(group_keys)
            .cogroup(salted_df.groupBy(group_keys))
            .applyInArrow(probe_segment, _RESULT_SCHEMA)
        )


def _next_segments(
    cells: np.ndarray,
    num_visited: int,
    offsets: np.ndarray,
    segment_rows: int,
    first_wave: float,
) -> np.ndarray:
    """Return the next segments to probe, given all ``cells`` (nearest first) and the count of segments visited."""
    cells = cells[offsets[cells] < offsets[cells + 1]]
    first_segments = offsets[cells] // segment_rows
    segment_counts = (offsets[cells + 1] - 1) // segment_rows - first_segments + 1
    num_segments = math.ceil(offsets[-1] / segment_rows)
    stop = 2 * num_visited
    if not num_visited:
        stop = max(
            _MIN_SEGMENTS_PER_WAVE,
            math.ceil(first_wave * num_segments),
            segment_counts[0],
        )
        # The first wave is always followed by a second, so merge them if the second would be the last.
        stop = num_segments if 2 * stop >= num_segments else stop
    # Adjacent cells may share a segment, but the list has fewer duplicate segments than there are cells.
    cells_needed = np.searchsorted(np.cumsum(segment_counts), stop + len(cells)) + 1
    segments = concat_ranges(
        first_segments[:cells_needed], segment_counts[:cells_needed]
    )
    return segments[np.sort(np.unique(segments, return_index=True)[1])][
        num_visited:stop
    ]


def _merged(top_k_df: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge new candidates into each query's top ``k`` and recompute ``rank``.

    ``is_new`` marks rows absent from the previous top ``k``. ``had_rivals`` marks queries with any new candidate.
    """
    query_window = Window.partitionBy("query_id")
    return (
        top_k_df.select(*candidates_df.columns, lit(False).alias("is_new"))
        .union(candidates_df.withColumn("is_new", lit(True)))
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"), every("is_new").alias("is_new"))
        .withColumn("had_rivals", F.max("is_new").over(query_window))
        .withColumn("rank", row_number().over(query_window.orderBy("score", "vec_id")))
        .filter(col("rank") <= k)
    )


def compute_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the search results, or 1 if there are no exact neighbours."""
    num_expected = exact_df.count()
    return (
        exact_df.join(results_df, ["query_id", "vec_id"], "left_semi").count()
        / num_expected
        if num_expected
        else 1.0
    )


def _filter_valid_vectors(table: DataFrame, key: str, vector_col: str) -> DataFrame:
    df = table.select(
        col(key).cast("bigint").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    return df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def _sample_pivots(sample: np.ndarray, num_pivots: int, seed: int) -> np.ndarray:
    """Sample distinct pivots with probability proportional to their distance from the nearest one already selected."""
    rng, selected = np.random.default_rng(seed), []
    distances = np.ones(len(sample))
    while len(selected) < num_pivots and distances.any():
        selected.append(rng.choice(len(sample), p=distances / distances.sum()))
        new_distances = np.linalg.norm(sample - sample[selected[-1]], axis=1)
        distances = (
            np.minimum(distances, new_distances) if len(selected) > 1 else new_distances
        )
    return sample[selected]


def _order_by_nearest_neighbour(points: np.ndarray) -> np.ndarray:
    """Order points along a greedy nearest-neighbour path, so that cells sharing a segment are close together."""
    points = points.copy()
    for i in range(1, len(points)):
        nearest = i + np.linalg.norm(points[i:] - points[i - 1], axis=1).argmin()
        points[[i, nearest]] = points[[nearest, i]]
    return points


def _build_inverted_files(segment: pa.Table, pivots: Pivots) -> pa.Table:
    segment = segment.sort_by("id")
    components, lengths = flatten_list_array(segment["vector"])
    pivot_ids = pivots.permutations(segment["vector"]).ravel()
    rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), pivots.depth)
    arrays = {
        "ids": np.asarray(segment["id"]),
        "components": components,
        "vector_offsets": lengths_to_offsets(lengths),
        "file_offsets": lengths_to_offsets(
            np.bincount(pivot_ids, minlength=len(pivots.points))
        ),
        "posted_rows": rows.astype(np.int32),
        "posted_ranks": ranks.astype(np.int16),
    }
    list_columns = {
        name: to_list_array(values, [0, len(values)]) for name, values in arrays.items()
    }
    return pa.table({"segment": segment["segment"][:1]} | list_columns)


@dataclass(frozen=True, eq=False)
class Segment:
    """One row of the index: vectors sorted by id, and the posting list of each pivot."""

    ids: np.ndarray
    components: np.ndarray
    vector_offsets: np.ndarray
    file_offsets: np.ndarray
    posted_rows: np.ndarray
    posted_ranks: np.ndarray

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance from ``permutation``. Missing pivots get rank ``depth``.

        The distance is ``depth * (depth + 1)``, minus ``2 * (depth - max(ranks))`` for each shared pivot.
        """
        depth = len(permutation)
        starts = self.file_offsets[permutation]
        lengths = self.file_offsets[permutation + 1] - starts
        postings = concat_ranges(starts, lengths)
        weights = depth - np.maximum(
            self.posted_ranks[postings], np.repeat(np.arange(depth), lengths)
        )
        overlap_scores = np.bincount(
            self.posted_rows[postings], weights, len(self.ids)
        ).astype(np.int64)
        return depth * (depth + 1) - 2 * overlap_scores

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        permutation: np.ndarray,
        k: int,
        first_wave_size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the nearest rows found, scoring ``first_wave_size`` candidates first."""
        num_rows = len(self.ids)
        order = (
            np.sort(self.footrules(permutation) * num_rows + np.arange(num_rows))
            % num_rows
        )
        order = order[
            ((self.ids != query_id) & (np.diff(self.vector_offsets) == len(query)))[
                order
            ]
        ]
        ids = self.ids[:0]
        distances = np.empty(0)
        num_scored = 0
        while num_scored < len(order):
            rows = order[num_scored : max(first_wave_size, 2 * num_scored)]
            num_scored += len(rows)
            num_previous = len(ids)
            ids = np.append(ids, self.ids[rows])
            vectors = sliding_window_view(self.components, len(query))[
                self.vector_offsets[rows]
            ]
            distances = np.append(distances, np.linalg.norm(vectors - query, axis=1))
            top_indices = np.lexsort((ids, distances))
            top_indices = top_indices[
                np.sort(np.unique(ids[top_indices], return_index=True)[1])[:k]
            ]
            ids = ids[top_indices]
            distances = distances[top_indices]
            if len(top_indices) == k and top_indices.max() < num_previous:
                break
        return ids, distances


def _search_segment(
    segment_row: pa.Table,
    query_block: pa.Table,
    pivots: Pivots,
    k: int,
    first_wave: float,
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if len(segment_row) and len(query_block):
        segment = Segment(
            *(
                flatten_list_array(segment_row[field.name])[0]
                for field in fields(Segment)
            )
        )
        first_wave_size = max(
            _MIN_WAVE_SIZE_PER_NEIGHBOUR * k, int(first_wave * len(segment.ids))
        )
        queries = query_block["vector"].to_numpy()
        permutations = pivots.permutations(query_block["vector"])
        for query_id, query, permutation in zip(
            query_block["id"].to_pylist(), queries, permutations
        ):
            ids, distances = segment.nearest(
                query_id, query, permutation, k, first_wave_size
            )
            results.append(
                pa.table(
                    {
                        "query_id": np.full(len(ids), query_id),
                        "vec_id": ids,
                        "score": distances,
                    }
                )
            )
    return pa.concat_tables(results).combine_chunks()
