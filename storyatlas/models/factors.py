"""Storage strategies and per-pass updates for a topic model's topic-term matrix.

The matrix grows with the vocabulary. The most frequent terms are broadcast, up to the broadcast limit. Of the rest,
terms that occur in only one block (block-local terms) are stored with that block, and the others are kept in a table
that is joined to the blocks. The resulting model is the same however the terms are split.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storyatlas.execution import (
    get_broadcast_limit,
    run_concurrently,
    materialize,
    materialize_by,
    register_pickle_by_value,
    prevent_broadcast,
)
from storyatlas.models.blocks import (
    Block,
    split_into_lists,
    lists_to_matrix,
    matrix_to_lists,
    unpack_block,
)
from storyatlas.models.solvers import Solver
from storyatlas.operators.bags import find_term_positions
from storyatlas.operators.skew import build_hot_key_filter
from storyatlas.operators.terms import Vocabulary
from storyatlas.operators.tree_sum import Batches, sum_parts, serialize_part, tree_sum

register_pickle_by_value(__name__)

BlockFunction = Callable[[Block, np.ndarray], pa.RecordBatch]
TotalsPredicate = Callable[[np.ndarray], bool]

# Overhead in bytes per broadcast term, excluding its text and factors.
_TERM_BYTES = 4
# Block-local terms: their positions in the block, document frequencies, and factors flattened in term-major order.
_LOCAL_TERMS_SCHEMA = "block_id bigint, own_at array<int>, own_df array<bigint>, own_factors array<double>"
_SUFFICIENT_STATS_SCHEMA = (
    f"term string, sums array<double>, part binary, {_LOCAL_TERMS_SCHEMA}"
)


class Factors(ABC):
    """A topic-term factor matrix and the solver's ``summary`` of it."""

    solver: Solver
    summary: np.ndarray

    @abstractmethod
    def table(self) -> DataFrame:
        """Return ``term, factors`` rows, where ``factors`` has one entry per topic."""

    @abstractmethod
    def map_blocks(
        self, blocks: DataFrame, func: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the factors of its terms."""

    @abstractmethod
    def advance(
        self, blocks: DataFrame, should_stop: TotalsPredicate | None = None
    ) -> tuple["Factors", np.ndarray]:
        """Run one pass over the corpus. Return the updated factors and the totals computed with the current ones.

        If ``should_stop(totals)`` is true, skip the update and return the current factors.
        """

    @abstractmethod
    def convert(
        self, solver: Solver, func: Callable[[np.ndarray], np.ndarray]
    ) -> "Factors":
        """Convert the factors for another solver. ``func`` must transform each term independently."""


def choose_factor_storage(
    factors_df: DataFrame, solver: Solver, vocabulary: Vocabulary
) -> Factors:
    """Choose a storage strategy for a vocabulary's stored ``term, factors`` table based on its measured size."""
    common = _create_empty_factors(factors_df.sparkSession, solver)
    limit = get_broadcast_limit(factors_df.sparkSession)
    if (
        vocabulary.size_with(8 * solver.topics) <= limit
        or (factors_df.agg(F.sum(_bytes(solver))).first()[0] or 0) <= limit
    ):
        return common.extended(factors_df)
    return _split_for_broadcast(
        common,
        materialize_by(
            factors_df.join(
                prevent_broadcast(vocabulary.terms.select("term", "df")), "term"
            ),
            "term",
        ),
    )


def derive_factors(factors: Column, solver: Solver, vocabulary: Vocabulary) -> Factors:
    """Build factors from an expression of ``term`` alone. They are computed on demand and never materialized."""
    terms = vocabulary.terms.select("term", "df")
    common = _create_empty_factors(terms.sparkSession, solver)
    if vocabulary.size_with(8 * solver.topics) <= get_broadcast_limit(
        terms.sparkSession
    ):
        return common.extended(terms.withColumn("factors", factors))
    return _split_for_broadcast(
        common, materialize_by(terms, "term").withColumn("factors", factors)
    )


def _create_empty_factors(spark: SparkSession, solver: Solver) -> "BroadcastFactors":
    empty_terms = spark.sparkContext.broadcast(pa.array([], pa.string()))
    return BroadcastFactors(spark, solver, empty_terms, np.zeros((solver.topics, 0)))


def _bytes(solver: Solver) -> Column:
    """Return the broadcast size in bytes of a ``term`` and its factors."""
    return octet_length("term") + _TERM_BYTES + 8 * solver.topics


def _build_broadcast_filter(
    common: "BroadcastFactors", candidates_df: DataFrame
) -> tuple[Column, bool]:
    """Return a predicate for the most frequent ``term, df`` rows that still fit the broadcast, and whether all fit."""
    remaining_bytes = get_broadcast_limit(candidates_df.sparkSession) - common.size
    return build_hot_key_filter(
        candidates_df, "term", "df", _bytes(common.solver), remaining_bytes
    )


def _split_for_broadcast(
    common: "BroadcastFactors", candidates_df: DataFrame
) -> Factors:
    """Move the most frequent materialized ``term, factors, df`` rows into the broadcast, up to its size limit."""
    is_common, all_fit = _build_broadcast_filter(common, candidates_df)
    common = common.extended(candidates_df.where(is_common))
    return common if all_fit else TableFactors(common, candidates_df.where(~is_common))


class BroadcastFactors(Factors):
    """Factors small enough to broadcast, stored as a ``values`` matrix aligned with the sorted ``terms``.

    A pass runs one task per core regardless of the block count. Each task returns one partial sum over its terms.
    """

    def __init__(
        self,
        spark: SparkSession,
        solver: Solver,
        terms: Broadcast,
        values: np.ndarray,
        num_seen: int | None = None,
    ) -> None:
        self.solver = solver
        self.summary = solver.summarize(values)
        self.terms, self.values = terms, values
        self._spark, self._met = spark, num_seen

    @property
    def size(self) -> int:
        """The broadcast size in bytes."""
        return self.terms.value.nbytes + self.values.nbytes

    def extended(self, factors_df: DataFrame) -> "BroadcastFactors":
        """Collect a ``term, factors`` table and merge it with these factors. The caller must check its size first."""
        rows = factors_df.select("term", "factors").toArrow()
        terms = pa.concat_arrays(
            [self.terms.value.cast(rows["term"].type), *rows["term"].chunks]
        )
        values = np.hstack(
            [
                self.values,
                lists_to_matrix(rows["factors"].combine_chunks(), self.solver.topics),
            ]
        )
        order = pc.sort_indices(terms).to_numpy().astype(np.intp)
        terms = self._spark.sparkContext.broadcast(terms.take(order))
        return BroadcastFactors(
            self._spark, self.solver, terms, values.take(order, axis=1)
        )

    def table(self) -> DataFrame:
        rows = pa.table(
            {"term": self.terms.value, "factors": matrix_to_lists(self.values)}
        )
        return self._spark.createDataFrame(rows)

    def map_blocks(
        self, blocks: DataFrame, func: BlockFunction, schema: str
    ) -> DataFrame:
        terms = self.terms
        values = self._spark.sparkContext.broadcast(self.values)

        def map_partition(batches: Batches) -> Batches:
            for block, positions in _iter_blocks_with_positions(batches, terms):
                yield func(block, np.take(values.value, positions, axis=1))

        return blocks.mapInArrow(map_partition, schema)

    def advance(
        self, blocks: DataFrame, should_stop: TotalsPredicate | None = None
    ) -> tuple[Factors, np.ndarray]:
        solver, summary = self.solver, self.summary
        terms = self.terms
        values = self._spark.sparkContext.broadcast(self.values)

        def compute_stats(batches: Batches) -> Iterator[list[np.ndarray]]:
            term_sums = np.zeros_like(values.value)
            totals = []
            is_seen = np.zeros(term_sums.shape[1], bool)
            for block, positions in _iter_blocks_with_positions(batches, terms):
                block_sums, block_totals = solver.sums(
                    block, np.take(values.value, positions, axis=1), summary
                )
                term_sums[:, positions] += block_sums
                is_seen[positions] = True
                totals.append(block_totals)
            if totals:
                yield [term_sums, sum(totals), is_seen.sum(keepdims=True)]

        sent_bytes = self._met and self._met * 8 * solver.topics
        term_sums, totals, (num_seen,) = tree_sum(
            _coalesce_to_default_parallelism(blocks),
            compute_stats,
            self.values.nbytes,
            sent_bytes,
        )
        values.destroy()
        if should_stop and should_stop(totals):
            return self, totals
        updated = solver.update(self.values, term_sums, totals)
        return (
            BroadcastFactors(self._spark, solver, terms, updated, int(num_seen)),
            totals,
        )

    def convert(
        self, solver: Solver, func: Callable[[np.ndarray], np.ndarray]
    ) -> "BroadcastFactors":
        return BroadcastFactors(
            self._spark, solver, self.terms, func(self.values), self._met
        )


class _BlockJoinLayout(NamedTuple):
    """The ``source`` blocks pre-partitioned for joins: ``blocks`` by ``block_id`` and their rare ``terms`` by ``term``.

    The ``is_own`` column flags block-local terms.
    """

    source: DataFrame
    blocks: DataFrame
    terms: DataFrame


class TableFactors(Factors):
    """Factors of any size, with ``common`` terms broadcast and rare terms stored in materialized tables.

    Rare terms start as ``term, factors, df`` rows in ``joined_df``, shuffled once for each of the few blocks that
    contain them. The first pass partitions the corpus and later passes reuse that layout, so they shuffle only
    factors. It also packs block-local terms into one ``local_df`` row per block. Most rare terms are block-local,
    so their sums need no aggregation across blocks.
    """

    def __init__(
        self,
        common: BroadcastFactors,
        joined_df: DataFrame,
        layout: _BlockJoinLayout | None = None,
        local_df: DataFrame | None = None,
    ) -> None:
        solver = common.solver

        def summarize_batches(batches: Batches) -> Iterator[list[np.ndarray]]:
            for batch in batches:
                yield [
                    solver.summarize(lists_to_matrix(batch["factors"], solver.topics))
                ]

        rare_df = (
            joined_df.select("factors")
            if local_df is None
            else joined_df.select("factors").union(local_df.select("own_factors"))
        )
        (rare_summary,) = tree_sum(
            _coalesce_to_default_parallelism(rare_df),
            summarize_batches,
            8 * solver.topics**2,
        ) or [0]
        self.solver = solver
        self.summary = common.summary + rare_summary
        self._common = common
        self._joined = joined_df
        self._placement = layout
        self._own = local_df

    @property
    def _rare(self) -> DataFrame:
        """The ``term, factors, df`` rows for all non-broadcast terms."""
        if self._own is None:
            return self._joined
        factors_expr = (
            f"slice(own_factors, n * {self.solver.topics} + 1, {self.solver.topics})"
        )
        explode_expr = f"inline(transform(own_at, (at, n) -> struct(terms[at] AS term, {factors_expr} AS factors, own_df[n] AS df)))"
        return self._joined.unionByName(
            self._placement.blocks.join(
                prevent_broadcast(self._own), "block_id"
            ).selectExpr(explode_expr)
        )

    def table(self) -> DataFrame:
        return self._common.table().union(self._rare.select("term", "factors"))

    def map_blocks(
        self, blocks: DataFrame, func: BlockFunction, schema: str
    ) -> DataFrame:
        terms = self._common.terms
        values = blocks.sparkSession.sparkContext.broadcast(self._common.values)

        def map_partition(batches: Batches) -> Batches:
            for item in _iter_blocks_with_factors(batches, terms, values):
                yield func(item.block, item.factors)

        return self._with_rare_factors(blocks).mapInArrow(map_partition, schema)

    def advance(
        self, blocks: DataFrame, should_stop: TotalsPredicate | None = None
    ) -> tuple[Factors, np.ndarray]:
        if not self._has_placed(blocks):
            is_local = expr("count(*) OVER (PARTITION BY term) = 1")
            terms = materialize_by(self._rare_terms(blocks), "term").withColumn(
                "is_own", is_local
            )
            self._placement = _BlockJoinLayout(
                blocks, materialize_by(blocks, "block_id"), terms
            )
        values = blocks.sparkSession.sparkContext.broadcast(self._common.values)
        # Caching is enough: only this pass uses the stats, and lost partitions are recomputed from materialized tables.
        stats_df = self._evidence(blocks, values).persist()
        try:
            has_joined_terms = stats_df.agg(count("term")).first()[0] > 0
            term_sums, totals = sum_parts(stats_df, self._common.values.nbytes)
            if should_stop and should_stop(totals):
                return self, totals
            return self._updated(stats_df, has_joined_terms, term_sums, totals), totals
        finally:
            stats_df.unpersist()
            values.destroy()

    def _evidence(self, blocks: DataFrame, values: Broadcast) -> DataFrame:
        """Compute sufficient statistics: per-block ``sums`` for rare terms and a per-task ``part`` for the rest."""
        solver = self.solver
        summary = self.summary
        terms = self._common.terms
        schema = to_arrow_schema(StructType.fromDDL(_SUFFICIENT_STATS_SCHEMA))

        def build_batch(num_rows: int, **columns: Iterable) -> pa.RecordBatch:
            return pa.record_batch(
                [
                    columns.get(field.name, pa.nulls(num_rows, field.type))
                    for field in schema
                ],
                schema,
            )

        def compute_stats(batches: Batches) -> Batches:
            term_sums = np.zeros_like(values.value)
            totals = []
            for (
                block_id,
                block,
                factors,
                positions,
                local_doc_freqs,
            ) in _iter_blocks_with_factors(batches, terms, values):
                sums, block_totals = solver.sums(block, factors, summary)
                term_sums[:, positions[positions >= 0]] += sums[:, positions >= 0]
                totals.append(block_totals)
                if len(
                    joined_idx := np.flatnonzero(
                        (positions < 0) & (local_doc_freqs == 0)
                    )
                ):
                    yield build_batch(
                        len(joined_idx),
                        term=block.terms.take(joined_idx),
                        sums=matrix_to_lists(sums[:, joined_idx]),
                    )
                if len(local_idx := np.flatnonzero(local_doc_freqs).astype(np.int32)):
                    packed = {
                        "own_factors": [factors[:, local_idx].T.ravel()],
                        "sums": [sums[:, local_idx].T.ravel()],
                    }
                    yield build_batch(
                        1,
                        block_id=[block_id],
                        own_at=[local_idx],
                        own_df=[local_doc_freqs[local_idx]],
                        **packed,
                    )
            if totals:
                yield build_batch(1, part=[serialize_part([term_sums, sum(totals)])])

        return _coalesce_to_default_parallelism(
            self._with_rare_factors(blocks)
        ).mapInArrow(compute_stats, _SUFFICIENT_STATS_SCHEMA)

    def _updated(
        self,
        stats_df: DataFrame,
        has_joined_terms: bool,
        term_sums: np.ndarray,
        totals: np.ndarray,
    ) -> Factors:
        """Compute the updated factors from a pass's sufficient statistics and aggregated partial sums."""
        num_topics = self.solver.topics
        update = partial(self.solver.update, totals=totals)

        def update_local(batches: Batches) -> Batches:
            for batch in batches:
                factors = update(
                    *(
                        lists_to_matrix(batch[name], num_topics)
                        for name in ("own_factors", "sums")
                    )
                )
                packed = split_into_lists(
                    pa.array(factors.T.ravel()),
                    batch["sums"].value_lengths().to_numpy(),
                )
                yield batch.select(["block_id", "own_at", "own_df"]).append_column(
                    "own_factors", packed
                )

        def update_joined() -> DataFrame:
            if not has_joined_terms:
                return stats_df.sparkSession.sql(
                    "SELECT '' AS term, array(0D) AS factors, 0L AS df LIMIT 0"
                )
            topic_sums = array(
                *(expr(f"sum(sums[{topic}])") for topic in range(num_topics))
            ).alias("sums")
            sums_df = stats_df.where("term IS NOT NULL").groupBy("term").agg(topic_sums)
            # Keep the stats on the left: Spark re-aliases the right side of a self-join, which would miss the cache.
            update_input_df = sums_df.join(prevent_broadcast(self._joined), "term")
            return materialize_by(
                self._map_terms(update_input_df, update, "factors", "sums"), "term"
            )

        local_df = (
            stats_df.where("block_id IS NOT NULL")
            .drop("term", "part")
            .mapInArrow(update_local, _LOCAL_TERMS_SCHEMA)
        )
        joined_df, local_df = run_concurrently(
            update_joined, partial(materialize, local_df)
        )
        common = self._common.convert(self.solver, partial(update, term_sums=term_sums))
        return TableFactors(common, joined_df, self._placement, local_df)

    def convert(
        self, solver: Solver, func: Callable[[np.ndarray], np.ndarray]
    ) -> Factors:
        """Convert the factors, broadcasting more terms if fewer topics free up space. Only the rest are materialized."""
        common = self._common.convert(solver, func)
        rare_df = self._rare
        is_common, all_fit = _build_broadcast_filter(common, rare_df)
        common = common.extended(
            self._map_terms(rare_df.where(is_common), func, "factors")
        )
        if all_fit:
            return common
        remaining_df = self._map_terms(rare_df.where(~is_common), func, "factors")
        return TableFactors(common, materialize(remaining_df), self._placement)

    def _has_placed(self, blocks: DataFrame) -> bool:
        return self._placement is not None and self._placement.source is blocks

    def _rare_terms(self, blocks: DataFrame) -> DataFrame:
        """Return ``block_id, position, term`` for each block's non-broadcast terms."""
        terms = self._common.terms

        def extract_rare_terms(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, block_terms in zip(batch["block_id"], batch["terms"]):
                    rare_idx = np.flatnonzero(
                        find_term_positions(block_terms.values, terms.value) < 0
                    ).astype(np.int32)
                    yield pa.record_batch(
                        {
                            "block_id": pa.repeat(block_id, len(rare_idx)),
                            "position": rare_idx,
                            "term": block_terms.values.take(rare_idx),
                        }
                    )

        return blocks.select("block_id", "terms").mapInArrow(
            extract_rare_terms, "block_id bigint, position int, term string"
        )

    def _with_rare_factors(self, blocks: DataFrame) -> DataFrame:
        """Attach the positions and factors of each block's ``joined`` terms and any block-local terms."""
        if self._has_placed(blocks):
            (_, blocks, terms), factors_df = self._placement, self._joined
            if self._own is not None:
                blocks = blocks.join(prevent_broadcast(self._own), "block_id", "left")
        else:
            terms = self._rare_terms(blocks).withColumn("is_own", lit(False))
            factors_df = self._rare
        block_factors_df = (
            terms.join(prevent_broadcast(factors_df), "term")
            .groupBy("block_id")
            .agg(
                expr(
                    "collect_list(struct(position, factors, IF(is_own, df, 0L))) AS joined"
                )
            )
        )
        return blocks.join(prevent_broadcast(block_factors_df), "block_id", "left")

    def _map_terms(
        self, terms_df: DataFrame, func: Callable[..., np.ndarray], *matrix_cols: str
    ) -> DataFrame:
        """Compute new ``factors`` for each term by applying ``func`` to the matrices in ``matrix_cols``."""
        num_topics = self.solver.topics

        def map_partition(batches: Batches) -> Batches:
            for batch in batches:
                factors = func(
                    *(lists_to_matrix(batch[name], num_topics) for name in matrix_cols)
                )
                yield pa.record_batch(
                    {
                        "term": batch["term"],
                        "factors": matrix_to_lists(factors),
                        "df": batch["df"],
                    }
                )

        return terms_df.mapInArrow(
            map_partition, "term string, factors array<double>, df bigint"
        )


def _coalesce_to_default_parallelism(blocks: DataFrame) -> DataFrame:
    return blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)


def _iter_blocks_with_positions(
    batches: Batches, terms: Broadcast
) -> Iterator[tuple[Block, np.ndarray]]:
    """Yield each block with the positions of its terms in the full vocabulary."""
    for batch in batches:
        for row in range(len(batch)):
            block = unpack_block(batch, row)
            term_ids = block.term_numbers
            yield block, (
                find_term_positions(block.terms, terms.value)
                if term_ids is None
                else term_ids
            )


class _BlockWithFactors(NamedTuple):
    """A block with the ``factors`` of all its terms.

    Attributes:
        positions: each term's index in the broadcast terms, or -1 for a rare term.
        own_df: the document frequency of each block-local rare term, or 0 for any other term.
    """

    block_id: int
    block: Block
    factors: np.ndarray
    positions: np.ndarray
    own_df: np.ndarray


def _iter_blocks_with_factors(
    batches: Batches, terms: Broadcast, values: Broadcast
) -> Iterator[_BlockWithFactors]:
    for batch in batches:
        for row in range(len(batch)):
            block = unpack_block(batch, row)
            positions = find_term_positions(block.terms, terms.value)
            factors = np.zeros((len(values.value), len(positions)))
            local_doc_freqs = np.zeros(len(positions), np.int64)
            factors[:, positions >= 0] = np.take(
                values.value, positions[positions >= 0], axis=1
            )
            rare_groups = (
                [batch["joined"][row].values.flatten()]
                if batch["joined"][row].is_valid
                else []
            )
            if "own_at" in batch.column_names and batch["own_at"][row].is_valid:
                rare_groups.append(
                    [
                        batch[name][row].values
                        for name in ("own_at", "own_factors", "own_df")
                    ]
                )
            for rare_idx, rare_factors, doc_freqs in rare_groups:
                flat_factors = (
                    rare_factors.flatten()
                    if isinstance(rare_factors, pa.ListArray)
                    else rare_factors
                )
                factors[:, rare_idx.to_numpy()] = (
                    flat_factors.to_numpy().reshape(-1, len(factors)).T
                )
                local_doc_freqs[rare_idx.to_numpy()] = doc_freqs.to_numpy()
            yield _BlockWithFactors(
                batch["block_id"][row].as_py(),
                block,
                factors,
                positions,
                local_doc_freqs,
            )
