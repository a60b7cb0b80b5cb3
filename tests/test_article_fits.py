"""Tests that per-article models avoid redundant computation and match a reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from storyatlas.models import article_topics


def reference_nmf(
    matrix: np.ndarray, topic_mix: np.ndarray, max_steps: int
) -> np.ndarray:
    """Return the NMF topic-term factors of a dense sentence-by-term matrix."""
    factors = topic_mix @ matrix
    topic_mix = topic_mix / len(matrix)
    for _ in range(0, max_steps, 5):
        previous_factors = factors.copy()
        for solution, fixed, weights in [
            (topic_mix, factors, matrix.T),
            (factors, topic_mix, matrix),
        ] * 5:
            for topic, (gram, target) in enumerate(
                zip(fixed @ fixed.T, fixed @ weights)
            ):
                solution[topic] = np.maximum(
                    solution[topic] + (target - gram @ solution) / gram[topic], 1e-9
                )
        if np.linalg.norm(factors - previous_factors) <= 1e-4 * np.linalg.norm(factors):
            break
    return factors


@pytest.mark.parametrize("max_steps", [7, 1000])
def test_nmf_deduplicates_identical_term_columns(monkeypatch, max_steps):
    rng = random.Random(0)
    # Synthetic articles: each sentence has ten words unique to it, one of which appears twice.
    articles = [
        [
            [*rng.choices("uvwxyz", k=6), *(f"own{row}_{n % 10}" for n in range(11))]
            for row in range(num_sentences)
        ]
        for num_sentences in range(4, 24)
    ]
    expected_factors = []
    for article in articles:
        article_matrices = article_topics._Matrices.of(pa.array([article]))
        matrix = article_matrices.sentences.project_back(
            np.eye(len(article)), article_matrices.sentences.weights
        )
        expected_factors.append(
            reference_nmf(matrix, article_matrices.first_mix(3), max_steps)
        )
    original_sweep, widths = article_topics._sweep, []

    def sweep_spy(solution, *args):
        widths.append(solution.shape[1])
        return original_sweep(solution, *args)

    monkeypatch.setattr(article_topics, "_sweep", sweep_spy)
    factors, _ = article_topics._fit_nmf(
        article_topics._Matrices.of(pa.array(articles)), 3, max_steps
    )
    np.testing.assert_allclose(factors, np.hstack(expected_factors), atol=1e-9)
    assert max(widths) < factors.shape[1] / 3
