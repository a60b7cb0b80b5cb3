"""Update rules for the topic models.

Every solver alternates between two steps that Spark can parallelize. With the term factors fixed, each
block of articles independently infers its topic mixtures and emits sufficient statistics. Each term is
then updated independently from those statistics. Mixtures are never stored between passes, so losing
an executor only costs a task retry.

Factors have shape (topics, terms), and mixtures have shape (topics, articles).
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from storyatlas.execution import register_pickle_by_value
from storyatlas.models.blocks import Block

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Solver(ABC):
    """Base class for algorithms that factorize the document-term matrix into ``topics`` components."""

    topics: int = 5
    max_passes: int = 1

    @abstractmethod
    def summarize(self, factors: np.ndarray) -> np.ndarray:
        """Compute the global factor statistics that every block needs. Must be additive over terms."""

    @abstractmethod
    def sums(
        self, block: Block, factors: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a block's sufficient statistics: per-term sums and totals, each with one row per topic."""

    @abstractmethod
    def update(
        self, factors: np.ndarray, term_sums: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return updated factors for a subset of terms, given statistics aggregated over the corpus."""

    def explained(self, totals: np.ndarray, summary: np.ndarray) -> float | None:
        """Return the explained fraction of the matrix's sum of squares, or None if the solver doesn't track it."""
        return None

    def has_converged(self, history: list[float | None]) -> bool:
        """Return whether to stop early, given the value of :meth:`explained` after each pass."""
        return False


@dataclass(frozen=True)
class Svd(Solver):
    """Truncated SVD by subspace iteration (Halko, Martinsson and Tropp, 2011).

    Used to initialize the topic models. With random initialization, NMF needs about three times as many
    passes and can miss a topic, and LDA wastes topics on rare terms.
    """

    max_passes: int = 3

    def summarize(self, factors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [factors @ factors.T, (factors * factors * factors).sum(axis=1)]
        )

    def sums(
        self, block: Block, factors: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        eigenvalues, eigenvectors = np.linalg.eigh(summary[:, :-1])
        norms = np.sqrt(
            np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
        )
        projected = (eigenvectors / norms).T @ block.project(factors)
        return block.project_back(projected, block.weights), projected @ projected.T

    def update(
        self, factors: np.ndarray, term_sums: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        return np.linalg.eigh(totals).eigenvectors[:, ::-1].T @ term_sums

    def heavier_sides(
        self, factors: np.ndarray, summary: np.ndarray, count: int
    ) -> np.ndarray:
        """Normalize the top ``count`` singular vectors and keep the dominant-sign part of each.

        This follows NNDSVD initialization (Boutsidis and Gallopoulos, 2008).
        """
        scales = np.sign(summary[:, -1]) / np.maximum(np.sqrt(np.diag(summary)), 1e-12)
        return np.maximum(factors[:count] * scales[:count, None], 0)


@dataclass(frozen=True)
class TopicSolver(Solver):
    """A solver whose factors and mixtures are non-negative, so they can be interpreted as topics."""

    name: ClassVar[str]

    @abstractmethod
    def start(self, directions: np.ndarray) -> np.ndarray:
        """Initialize the factors for a subset of terms from their entries in :meth:`Svd.heavier_sides`."""

    @abstractmethod
    def topic_lengths(self, summary: np.ndarray) -> np.ndarray:
        """Return the per-topic norms used to normalize the factors for output."""

    @abstractmethod
    def mix(self, block: Block, factors: np.ndarray, summary: np.ndarray) -> np.ndarray:
        """Infer each article's mixture weights over the normalized topics."""


@dataclass(frozen=True)
class Nmf(TopicSolver):
    """Non-negative matrix factorization by alternating least squares (Cichocki and Phan, 2009).

    Missing entries are treated as zeros, which Spark's built-in ALS doesn't support.
    """

    name: ClassVar[str] = "nmf"
    max_passes: int = 1000
    tolerance: float = 3e-4
    over_relaxation: float = 0.5

    def start(self, directions: np.ndarray) -> np.ndarray:
        return directions + 1e-9

    def summarize(self, factors: np.ndarray) -> np.ndarray:
        return factors @ factors.T

    def topic_lengths(self, summary: np.ndarray) -> np.ndarray:
        return np.sqrt(np.diag(summary))

    def mix(self, block: Block, factors: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return (
            _solve_nonnegative_least_squares(summary, block.project(factors))
            * self.topic_lengths(summary)[:, None]
        )

    def sums(
        self, block: Block, factors: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        projected = block.project(factors)
        mix = _solve_nonnegative_least_squares(summary, projected)
        cross_term = (mix * projected).sum(axis=1)
        sum_of_squares = np.full(self.topics, block.weights @ block.weights)
        return block.project_back(mix, block.weights), np.column_stack(
            [mix @ mix.T, cross_term, sum_of_squares]
        )

    def update(
        self, factors: np.ndarray, term_sums: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        solution = _solve_nonnegative_least_squares(
            totals[:, :-2], term_sums, start=factors, sweeps=10
        )
        # Over-relaxation: step past the least-squares solution to speed up convergence.
        return np.maximum(solution + self.over_relaxation * (solution - factors), 0)

    def explained(self, totals: np.ndarray, summary: np.ndarray) -> float:
        return float(
            (2 * totals[:, -2].sum() - (totals[:, :-2] * summary).sum()) / totals[0, -1]
        )

    def has_converged(self, history: list[float]) -> bool:
        return (
            len(history) > 2
            and abs(history[-1] - history[-2]) <= self.tolerance * history[-1]
        )


@dataclass(frozen=True)
class Lda(TopicSolver):
    """Latent Dirichlet allocation by batch variational Bayes (Blei, Ng and Jordan, 2003).

    Each pass processes every article exactly once, whereas Spark's online optimizer samples them. Within
    a pass, an article's mixture is updated until its mean absolute change is within ``mix_tolerance``.
    """

    name: ClassVar[str] = "lda"
    max_passes: int = 10
    mix_tolerance: float = 1e-3
    max_mix_steps: int = 1000

    @property
    def prior(self) -> float:
        return 1 / self.topics

    def start(self, directions: np.ndarray) -> np.ndarray:
        return 1 + 5 * directions

    def summarize(self, factors: np.ndarray) -> np.ndarray:
        return factors.sum(axis=1)

    def topic_lengths(self, summary: np.ndarray) -> np.ndarray:
        return summary

    def mix(self, block: Block, factors: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return self.assign(block, _compute_expected_term_weights(factors, summary))[0]

    def sums(
        self, block: Block, factors: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mix, term_sums = self.assign(
            block, _compute_expected_term_weights(factors, summary)
        )
        return term_sums, mix.sum(axis=1, keepdims=True)

    def update(
        self, factors: np.ndarray, term_sums: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        return self.prior + term_sums

    def assign(
        self, block: Block, expected_terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step, splitting each term weight across topics. Return the mixtures and per-term sums.

        Convergence is checked per article, so a mixture does not depend on the rest of the block. Converged
        articles are dropped from the working arrays once they make up a third of the remaining articles.
        """
        all_entries = np.take(expected_terms.astype(np.float32), block.columns, axis=1)
        all_weights = block.weights.astype(np.float32)
        mix = np.ones((self.topics, len(block.sizes)))
        indices = np.arange(len(block.sizes))
        sizes = block.sizes
        entries = all_entries
        weights = all_weights
        active = np.ones(len(indices), bool)
        current_mix = mix.copy()
        for steps_left in range(self.max_mix_steps, 0, -1):
            expected_mix, scaled_weights = _scale_weights(
                current_mix, sizes, entries, weights
            )
            topic_sums = np.add.reduceat(
                entries * scaled_weights, np.cumsum(sizes) - sizes, axis=1
            )
            previous_mix = current_mix
            current_mix = self.prior + (expected_mix * topic_sums).astype(np.float64)
            needs_update = (
                np.abs(current_mix - previous_mix).mean(axis=0) > self.mix_tolerance
            ) & (steps_left > 1)
            finished = np.flatnonzero(active & ~needs_update)
            mix[:, indices[finished]] = current_mix.take(finished, axis=1)
            active &= needs_update
            if not active.any():
                break
            if 3 * active.sum() <= 2 * len(active):
                entry_idx = np.flatnonzero(np.repeat(active, sizes))
                indices = indices[active]
                sizes = sizes[active]
                entries = entries.take(entry_idx, axis=1)
                weights = weights[entry_idx]
                active, current_mix = active[active], current_mix.compress(
                    active, axis=1
                )
        return mix, expected_terms * block.project_back(
            *_scale_weights(mix, block.sizes, all_entries, all_weights)
        )


def _scale_weights(
    mix: np.ndarray, sizes: np.ndarray, entries: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected mixtures, and each weight divided by its term's likelihood under the article's mixture."""
    expected_mix = np.exp(digamma(mix)).astype(np.float32)
    return expected_mix, weights / (
        (np.repeat(expected_mix, sizes, axis=1) * entries).sum(axis=0) + 1e-30
    )


def _compute_expected_term_weights(
    factors: np.ndarray, topic_totals: np.ndarray
) -> np.ndarray:
    return np.exp(digamma(factors) - digamma(topic_totals)[:, None])


def digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function for positive inputs using its recurrence and asymptotic series."""
    y = x + 4
    return (
        np.log(y)
        - 0.5 / y
        - (1 - 0.1 / (y * y)) / (12 * y * y)
        - 1 / x
        - 1 / (x + 1)
        - 1 / (x + 2)
        - 1 / (x + 3)
    )


def _solve_nonnegative_least_squares(
    gram: np.ndarray,
    targets: np.ndarray,
    start: np.ndarray | None = None,
    sweeps: int = 30,
) -> np.ndarray:
    """Minimize ``x'Gx - 2b'x`` subject to ``x >= 0`` for each column ``b`` of ``targets``, by coordinate descent."""
    solution = np.zeros_like(targets) if start is None else start.copy()
    for _ in range(sweeps):
        for topic in np.flatnonzero(np.diag(gram) > 0):
            step = (targets[topic] - gram[topic] @ solution) / gram[topic, topic]
            solution[topic] = np.maximum(solution[topic] + step, 0)
    return solution
