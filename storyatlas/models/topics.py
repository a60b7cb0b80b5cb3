"""Fit topic models on a corpus and use them to score articles."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, expr, lit

from storyatlas.execution import (
    run_concurrently,
    register_pickle_by_value,
    prevent_broadcast,
)
from storyatlas.models.blocks import Block, split_into_lists, matrix_to_lists, to_blocks
from storyatlas.models.factors import Factors, derive_factors
from storyatlas.models.solvers import Lda, Nmf, Svd, TopicSolver
from storyatlas.operators.terms import Corpus, select_top_terms

register_pickle_by_value(__name__)

_SVD_OVERSAMPLES = 10


@dataclass(frozen=True)
class TopicModel:
    """Fitted factors, with the number of training ``passes`` and the explained fraction of the matrix, if known."""

    factors: Factors
    passes: int
    explained: float | None

    @classmethod
    def fit(cls, blocks: DataFrame, factors: Factors) -> "TopicModel":
        """Update the factors over all blocks of a corpus until the solver converges or reaches ``max_passes``."""
        solver = factors.solver
        if not factors.summary.any():
            return cls(factors, 0, None)
        history = []

        def should_stop(explained_history: list[float | None]) -> bool:
            return len(explained_history) >= solver.max_passes or solver.has_converged(
                explained_history
            )

        def should_skip_update(totals: np.ndarray) -> bool:
            """Skip the last update if the explained fraction is tracked, as it describes the pass's input factors."""
            explained = solver.explained(totals, factors.summary)
            return explained is not None and should_stop([*history, explained])

        while True:
            next_factors, totals = factors.advance(blocks, should_skip_update)
            history.append(solver.explained(totals, factors.summary))
            if should_stop(history):
                return cls(next_factors, len(history), history[-1])
            factors = next_factors

    def term_weights(self) -> DataFrame:
        """Return ``topic, term, weight``. Weights are probabilities for LDA and L2-normalized per topic for NMF."""
        norms = [
            float(norm) or 1.0
            for norm in self.factors.solver.topic_lengths(self.factors.summary)
        ]
        return (
            self.factors.table()
            .selectExpr("term", "posexplode(factors) AS (topic, factor)")
            .select(
                "topic",
                "term",
                (col("factor") / lit(norms)[col("topic")]).alias("weight"),
            )
        )

    def heaviest_terms(self, count: int) -> DataFrame:
        """Return ``topic, term_rank, term, weight`` for each topic's top ``count`` terms by weight."""
        return select_top_terms(self.term_weights(), ["topic"], count).select(
            "topic", "term_rank", "term", "weight"
        )

    def topic_names(self) -> Column:
        """Return an array literal containing each topic's top term."""
        return lit([row.term for row in sorted(self.heaviest_terms(1).collect())]).cast(
            "array<string>"
        )

    def shares(self, blocks: DataFrame) -> DataFrame:
        """Return each article's topic distribution as ``article_id, shares``; uniform if all its weights are zero."""
        solver = self.factors.solver
        summary = self.factors.summary

        def score_block(block: Block, factors: np.ndarray) -> pa.RecordBatch:
            mix = solver.mix(block, factors, summary)
            mix[:, ~mix.any(axis=0)] = 1
            return pa.record_batch(
                {
                    "article_id": block.ids,
                    "shares": matrix_to_lists(mix / mix.sum(axis=0)),
                }
            )

        return self.factors.map_blocks(
            blocks, score_block, f"{_get_id_field_ddl(blocks)}, shares array<double>"
        )

    def article_terms(self, blocks: DataFrame, topics: int, terms: int) -> DataFrame:
        """Return ``article_id, terms``: the article's terms that rank highest in each of its top topics."""
        solver = self.factors.solver
        summary = self.factors.summary

        def select_block_terms(block: Block, factors: np.ndarray) -> pa.RecordBatch:
            top_terms = select_topic_terms(
                block, factors, solver.mix(block, factors, summary), topics, terms
            )
            return pa.record_batch({"article_id": block.ids, "terms": top_terms})

        return self.factors.map_blocks(
            blocks,
            select_block_terms,
            f"{_get_id_field_ddl(blocks)}, terms array<string>",
        )


def select_topic_terms(
    block: Block, factors: np.ndarray, mix: np.ndarray, topics: int, terms: int
) -> pa.ListArray:
    """Select each article's top terms for each of its top topics, breaking ties by lowest index."""
    top_topics = np.argsort(-mix, axis=0, kind="stable")[:topics]
    doc_idx = np.repeat(np.arange(len(block.sizes)), block.sizes)
    is_top = (
        np.arange(len(doc_idx)) - (np.cumsum(block.sizes) - block.sizes)[doc_idx]
        < terms
    )
    # Rank the terms once per topic, so each (article, rank) pair can be packed into one integer sort key.
    order = np.argsort(-factors, axis=1, kind="stable")
    ranks = np.argsort(order, axis=1)
    n_cols = factors.shape[1]
    top_columns = [
        order[
            topic[doc_idx[is_top]],
            np.sort(doc_idx * n_cols + ranks[topic[doc_idx], block.columns])[is_top]
            % n_cols,
        ]
        for topic in top_topics
    ]
    columns = np.concatenate(top_columns)[
        np.argsort(np.tile(doc_idx[is_top], len(top_topics)), kind="stable")
    ]
    return split_into_lists(
        block.terms.take(columns), np.minimum(block.sizes, terms) * len(top_topics)
    )


def _get_id_field_ddl(blocks: DataFrame) -> str:
    return f"article_id {blocks.schema['ids'].dataType.elementType.simpleString()}"


def fit_models(
    corpus: Corpus, *solvers: TopicSolver, seed: int = 10
) -> tuple[DataFrame, list[TopicModel]]:
    """Convert a corpus to blocks once and fit several models concurrently. Return the blocks and the models.

    Random initial values are hashes of the seed and the terms, so they don't depend on partitioning.
    """
    svd = Svd(max(solver.topics for solver in solvers) + _SVD_OVERSAMPLES)
    noise = array(
        *(
            expr(f"xxhash64(term, {seed}, {row}) / pow(2, 63)")
            for row in range(svd.topics)
        )
    )
    blocks, factors = run_concurrently(
        lambda: to_blocks(corpus), lambda: derive_factors(noise, svd, corpus.vocabulary)
    )
    svd_factors = TopicModel.fit(blocks, factors).factors
    to_nonnegative = partial(svd.heavier_sides, summary=svd_factors.summary)

    def fit_model(solver: TopicSolver) -> TopicModel:
        initial_factors = svd_factors.convert(
            solver,
            lambda values: solver.start(to_nonnegative(values, count=solver.topics)),
        )
        return TopicModel.fit(blocks, initial_factors)

    return blocks, run_concurrently(*(partial(fit_model, solver) for solver in solvers))


def intersect_terms(left: Column | str, right: Column | str) -> Column:
    """Return the elements of ``left`` that also occur in ``right``, preserving order and duplicates."""
    return F.filter(left, lambda term: array_contains(right, term))


def consensus_topics(
    corpus: Corpus, topics: int = 3, terms: int = 3, model_topics: int = 5
) -> DataFrame:
    """Return ``article_id, lda_terms, nmf_terms, topics``: each model's top terms and their intersection."""
    blocks, models = fit_models(corpus, Lda(model_topics), Nmf(model_topics))
    lda, nmf = (
        model.article_terms(blocks, topics, terms).withColumnRenamed(
            "terms", f"{model.factors.solver.name}_terms"
        )
        for model in models
    )
    return lda.join(prevent_broadcast(nmf), "article_id").withColumn(
        "topics", intersect_terms("lda_terms", "nmf_terms")
    )
