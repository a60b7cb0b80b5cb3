"""Queries for term weighting, topic modelling and classification."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from storyatlas.models import article_topics, saved
from storyatlas.models.solvers import Lda, Nmf, TopicSolver
from storyatlas.models.topics import TopicModel, consensus_topics, fit_models
from storyatlas.operators import terms
from storyatlas.plans import classify
from storyatlas.queries.inputs import Inputs
from storyatlas.reports import themes


def _fit_and_save(inputs: Inputs, solver: TopicSolver) -> TopicModel:
    _, (model,) = fit_models(inputs.corpus, solver)
    saved.save_topic_model(inputs.new_store(), model, inputs.corpus.vocabulary)
    return model


def tfidf_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF weight of every term in each article."""
    return Inputs(spark, folder).corpus.weights().drop("raw_weight")


def term_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the corpus vocabulary with inverse document frequencies and save it for later batches."""
    inputs = Inputs(spark, folder)
    term_stats = inputs.corpus.term_statistics()
    saved.save_vocabulary(
        inputs.new_store(), replace(inputs.corpus.vocabulary, terms=term_stats)
    )
    return term_stats


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's top three terms by TF-IDF weight."""
    ranked_terms = terms.select_top_terms(
        Inputs(spark, folder).corpus.weights(), ["article_id"], 3
    )
    return ranked_terms.select("article_id", "term_rank", "term", "weight")


def lda_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a five-topic LDA model and return the top five terms per topic."""
    return _fit_and_save(Inputs(spark, folder), Lda()).heaviest_terms(5)


def nmf_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a five-topic NMF model and return the top five terms per topic, with the model's explained fraction."""
    model = _fit_and_save(Inputs(spark, folder), Nmf())
    return model.heaviest_terms(5).withColumn(
        "explained", lit(model.explained).cast("double")
    )


def article_topic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's topic distribution under both LDA and NMF."""
    blocks, models = fit_models(Inputs(spark, folder).corpus, Lda(), Nmf())
    lda_shares, nmf_shares = (
        model.shares(blocks).selectExpr(
            "article_id",
            f"'{model.factors.solver.name}' AS model",
            "posexplode(shares) AS (topic, share)",
        )
        for model in models
    )
    return lda_shares.union(nmf_shares)


def topic_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's LDA and NMF topic terms and their intersection."""
    inputs = Inputs(spark, folder)
    topic_terms = inputs.corpus.bags.select("article_id").join(
        consensus_topics(inputs.corpus), "article_id", "left"
    )
    return topic_terms.withColumns(
        {name: expr(f"coalesce({name}, array())") for name in topic_terms.columns[1:]}
    )


def per_article_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract topic terms by fitting LDA and NMF per article, so results are independent of the corpus."""
    inputs = Inputs(spark, folder)
    return article_topics.per_article_topics(inputs.articles, inputs.stop_words)


def topic_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare NMF models with 3, 5, 10 and 20 topics to help choose a topic count."""
    return themes.sweep_topic_counts(Inputs(spark, folder).corpus).withColumnRenamed(
        "passes", "rounds"
    )


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each article's newspaper section from its text."""
    inputs = Inputs(spark, folder)
    return classify.classify_categories(
        inputs.articles, inputs.stop_words, inputs.new_store()
    )


def infer_missing_province(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each article's province from its text, excluding place names."""
    inputs = Inputs(spark, folder)
    return classify.infer_provinces(
        inputs.articles, inputs.gazetteer, inputs.new_store()
    )
