"""Cross-article queries: news coverage by place and time, and related articles."""

from pyspark.sql import DataFrame, SparkSession

from storyatlas.execution import prevent_broadcast
from storyatlas.models.solvers import Nmf
from storyatlas.models.topics import fit_models
from storyatlas.operators import focus_time
from storyatlas.queries.inputs import Inputs
from storyatlas.reports import coverage, network, stories, themes


def place_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate articles by focus location and focus date."""
    inputs = Inputs(spark, folder)
    dated = focus_time.dated_articles(inputs.articles)
    return coverage.build_place_timeline(
        dated.join(prevent_broadcast(inputs.locations()), "article_id")
    )


def region_coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count located articles by place, district and province, with subtotals and shares."""
    inputs = Inputs(spark, folder)
    return coverage.build_region_rollup(inputs.located(), inputs.gazetteer)


def place_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a place gets at least three times its baseline coverage."""
    return coverage.detect_place_bursts(Inputs(spark, folder).located())


def upcoming_dates_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the future dates mentioned in each place's articles."""
    inputs = Inputs(spark, folder)
    return coverage.find_upcoming_dates(
        inputs.locations(),
        focus_time.aggregate_time_tags(
            focus_time.extract_resolved_dates(inputs.articles)
        ),
    )


def approx_place_story_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct stories that mention each place, by month and overall."""
    inputs = Inputs(spark, folder)
    return coverage.estimate_story_counts(inputs.articles, inputs.scores())


def enrichment_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles that pass each enrichment stage, by section."""
    inputs = Inputs(spark, folder)
    return coverage.compute_enrichment_yield(inputs.articles, inputs.gazetteer)


def place_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of places that co-occur in articles, with their frequency relative to chance."""
    return network.compute_cooccurrence(
        network.count_place_sets(Inputs(spark, folder).scores())
    )


def place_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each place's centrality in the co-occurrence graph."""
    return network.compute_centrality(
        network.count_place_sets(Inputs(spark, folder).scores())
    )


def place_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-weighted terms in each place's articles."""
    inputs = Inputs(spark, folder)
    located, corpus = inputs.located_beside(lambda: inputs.corpus)
    return themes.get_place_keywords(located, corpus, inputs.gazetteer)


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten terms whose usage grew most in each week."""
    inputs = Inputs(spark, folder)
    return themes.get_trending_terms(inputs.articles, inputs.corpus)


def place_topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly topic distribution of each place's articles."""
    inputs = Inputs(spark, folder)
    located, (blocks, (model,)) = inputs.located_beside(
        lambda: fit_models(inputs.corpus, Nmf())
    )
    return themes.get_place_topic_trends(located, model, blocks)


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """For each article, find the three most similar other articles about the same place and date."""
    inputs = Inputs(spark, folder)
    located, corpus = inputs.located_beside(lambda: inputs.corpus)
    return stories.related_articles(inputs.with_focus_time(located), corpus)


def story_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Build story threads by linking articles that share a place and a keyword within three days."""
    inputs = Inputs(spark, folder)
    located, corpus = inputs.located_beside(lambda: inputs.corpus)
    return stories.story_threads(located, corpus.keywords(), inputs.gazetteer)
