"""Queries that segment, tokenize and clean article text."""

from pyspark.sql import DataFrame, SparkSession

from storyatlas.functions import text
from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.operators import focus_time, tokens
from storyatlas.queries.inputs import Inputs
from storyatlas.reports import themes


def split_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split article bodies into sentence-like segments whose boundaries a place match cannot cross."""
    return tokens.split_segments(Inputs(spark, folder).articles)


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return lemmatized tokens with their positions and a place candidate flag, excluding stop words."""
    inputs = Inputs(spark, folder)
    return tokens.clean_tokens(
        inputs.articles.select("article_id", "detail"), inputs.lexicon
    )


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and lemmatize each article's header and body."""
    inputs = Inputs(spark, folder)
    return tokens.lemmatize_texts(inputs.articles, inputs.lexicon)


def proper_noun_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Tag cleaned tokens as proper nouns based on context rather than their own capitalization."""
    inputs = Inputs(spark, folder)
    bodies = inputs.articles.select("article_id", "detail")
    tagged_tokens = ProperNounTagger.fit(bodies, inputs.lexicon).tag(
        bodies, inputs.lexicon
    )
    return tagged_tokens.selectExpr(
        "article_id", "seg", "pos", "token", "is_candidate AS is_proper", "probability"
    )


def strip_footer(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the publication footer from each body by pattern and, for comparison, by line position."""
    return Inputs(spark, folder).articles.select(
        "article_id",
        text.without_footer("detail").alias("body"),
        text.footer("detail").alias("footer"),
        text.without_second_last_line("detail").alias("body_by_position"),
    )


def stack_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the header, summary and body into one row per section, with the section's weight."""
    return focus_time.stack_sections(
        Inputs(spark, folder).articles.select(
            "article_id", "header", "summary", "detail"
        )
    )


def topic_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lowercase tokens from each body, excluding the most common function words."""
    return tokens.extract_topic_tokens(Inputs(spark, folder).articles)


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find stop word candidates: tokens that make up at least 0.2% of the corpus."""
    inputs = Inputs(spark, folder)
    return themes.find_frequent_tokens(inputs.articles, inputs.lexicon)
