import itertools
import math
import random

import numpy as np
import pytest

from storyatlas.models import factors, saved
from storyatlas.models.article_topics import per_article_topics
from storyatlas.models.blocks import Block
from storyatlas.models.solvers import Lda, Nmf, digamma
from storyatlas.models.topics import intersect_terms, fit_models
from storyatlas.operators import tree_sum
from storyatlas.operators.terms import Corpus
from storyatlas.queries import topics
from storyatlas.queries.inputs import Inputs
from storyatlas.sources.store import Store
from tests.support import make_articles, get_shuffle_columns, make_df, rows_of


@pytest.fixture(scope="module")
def matrix(expected):
    """Return the dense article-by-term TF-IDF matrix as a pandas DataFrame."""
    weights = expected.sql("SELECT * FROM tfidf_terms").to_pandas()
    return weights.pivot(index="article_id", columns="term", values="weight").fillna(0)


@pytest.fixture(scope="module")
def planted(spark, lexicon):
    """Build a synthetic corpus of three topics with disjoint vocabularies, plus two articles with no terms."""
    rng = random.Random(0)
    bodies = [
        " ".join(f"{'xyz'[n % 3]}{rng.randrange(12)}" for _ in range(40))
        for n in range(90)
    ]
    return Corpus.fit(make_articles(spark, [*bodies, None, "the"]), lexicon)


def optimal_explained_ratio(matrix, rank: int) -> float:
    squared_singular_values = np.linalg.svd(matrix.to_numpy(), compute_uv=False) ** 2
    return squared_singular_values[:rank].sum() / squared_singular_values.sum()


def test_lda_and_nmf_recover_planted_topics(planted):
    blocks, models = fit_models(planted, Lda(3), Nmf(3))
    for model in models:
        topic_labels = {
            (topic, term[0])
            for topic, term in rows_of(model.heaviest_terms(5), "topic", "term")
        }
        assert sorted(label for _, label in topic_labels) == ["x", "y", "z"]
        assert {
            (np.argmax(shares), "xyz"[article_id % 3])
            for article_id, shares in rows_of(model.shares(blocks))
        } == topic_labels


def test_table_factors_and_tree_aggregation_produce_same_model(
    planted, broadcast_limit, monkeypatch
):
    def fit():
        blocks, models = fit_models(planted, Lda(3, max_passes=2), Nmf(3, max_passes=3))
        weights = [
            [row[2] for row in rows_of(model.term_weights())] for model in models
        ]
        return (
            type(models[0].factors),
            weights,
            [[row[1] for row in rows_of(model.shares(blocks))] for model in models],
        )

    _, *expected_results = fit()
    monkeypatch.setattr(tree_sum, "_fan_in", lambda part_bytes: 2)
    planted = Corpus(planted.bags.repartition(5), planted.vocabulary)
    for limit, expected_type in (
        (10**6, factors.BroadcastFactors),
        (100, factors.TableFactors),
    ):
        broadcast_limit(limit)
        factors_type, *results = fit()
        assert factors_type is expected_type
        for result, expected_result in zip(results, expected_results):
            np.testing.assert_allclose(result, expected_result, atol=1e-5)


def test_saved_model_scores_match_fitted_model(spark, planted, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        saved.load_topic_model(store)
    blocks, (model,) = fit_models(planted, Nmf(3))
    saved.save_topic_model(store, model, planted.vocabulary)
    assert rows_of(saved.load_topic_model(store).shares(blocks)) == rows_of(
        model.shares(blocks)
    )
    vocabulary = saved.load_vocabulary(store)
    assert (vocabulary.articles, rows_of(vocabulary.terms)) == (
        92,
        rows_of(planted.vocabulary.terms),
    )


def test_intersect_terms_preserves_order_and_duplicates(spark):
    df = make_df(
        spark, "a array<string>, b array<string>", [(["b", "c", "a", "b"], ["a", "b"])]
    )
    assert df.select(intersect_terms("a", "b")).first()[0] == ["b", "a", "b"]


def test_per_article_topics_are_recovered_independently_of_corpus(spark, folder):
    body = (
        "Flood river dam. River flood dam. " * 3
        + "Budget tax loan. Loan tax budget? " * 3
        + "Match goal team. " * 5
    )
    lexicon = Inputs(spark, folder).stop_words
    articles = make_articles(spark, [body, None, "the", "lone"])
    results = rows_of(per_article_topics(articles, lexicon), "article_id", "topics")
    assert sorted(results[0][1]) == sorted(
        "flood river dam budget tax loan match goal team".split()
    )
    assert [topic_terms for _, topic_terms in results[1:]] == [[], [], ["lone"] * 3]

    full_corpus_result = topics.per_article_topics(spark, folder).where(
        "article_id % 7 = 0"
    )
    subset_result = per_article_topics(
        Inputs(spark, folder).articles.where("article_id % 7 = 0"), lexicon
    )
    assert rows_of(full_corpus_result) == rows_of(subset_result)


def test_converged_articles_do_not_change_with_a_higher_step_limit(spark, folder):
    inputs = Inputs(spark, folder)
    fits = [
        per_article_topics(inputs.articles, inputs.stop_words, max_steps=steps)
        for steps in (5, 1000, 5000)
    ]
    low_limit_rows, baseline_rows, high_limit_rows = map(rows_of, fits)
    assert low_limit_rows != baseline_rows == high_limit_rows


def test_topic_mixture_converges_independently_of_other_articles_in_block():
    rng = np.random.default_rng(0)
    terms = rng.dirichlet(np.ones(30), 5)
    block = Block(
        None, range(30), np.full(40, 12), rng.integers(0, 30, 480), rng.random(480)
    )
    mixtures, _ = Lda().assign(block, terms)
    assert (
        np.median(
            np.abs(mixtures - Lda(mix_tolerance=1e-6).assign(block, terms)[0]).max(
                axis=0
            )
        )
        < 0.02
    )
    single_mixture, _ = Lda().assign(
        Block(None, range(30), block.sizes[:1], block.columns[:12], block.weights[:12]),
        terms,
    )
    assert single_mixture[:, 0].tolist() == mixtures[:, 0].tolist()


def test_pass_with_table_factors_does_not_shuffle_corpus(planted, broadcast_limit):
    broadcast_limit(100)
    blocks, (model,) = fit_models(planted, Nmf(3, max_passes=1))
    shuffles = get_shuffle_columns(model.shares(blocks))
    assert len(shuffles) == 2 and not any(
        {"weights", "position"} & set(columns) for columns in shuffles
    )


def test_digamma():
    points = np.array([0.05, 0.2, 1, 7.5, 1e4])
    finite_differences = [
        (math.lgamma(x * 1.0001) - math.lgamma(x * 0.9999)) / (x * 0.0002)
        for x in points
    ]
    assert digamma(points) == pytest.approx(finite_differences, abs=1e-5)
