"""Queries for each stage of date extraction, from matching phrases to selecting the focus date."""

from pyspark.sql import DataFrame, SparkSession

from storyatlas.functions.dates import build_free_grammar
from storyatlas.operators import focus_time
from storyatlas.queries.inputs import Inputs
from storyatlas.reports import timing

_MENTION_COLUMNS = ("article_id", "section", "char_offset", "phrase", "kind")


def date_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every English date phrase in headers, summaries and bodies, with its position."""
    return focus_time.date_mentions(Inputs(spark, folder).articles).select(
        *_MENTION_COLUMNS
    )


def resolve_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date phrases that resolve to a valid date, relative to the article's publication date."""
    return focus_time.extract_resolved_dates(Inputs(spark, folder).articles).select(
        *_MENTION_COLUMNS, "tag_date"
    )


def free_form_date_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved dates in looser wording too: numeric dates, bare months, fiscal years, "a fortnight ago"."""
    return focus_time.extract_resolved_dates(
        Inputs(spark, folder).articles, build_free_grammar()
    ).select(*_MENTION_COLUMNS, "tag_date")


def time_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's distinct dates with their mention count, first occurrence and weight."""
    return focus_time.aggregate_time_tags(
        focus_time.extract_resolved_dates(Inputs(spark, folder).articles)
    ).drop("publication_date")


def time_tag_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each date's positional weight and its share of the article's total weight."""
    share_expr = "weight / sum(weight) OVER (PARTITION BY article_id) AS share"
    return time_tags(spark, folder).selectExpr(
        "article_id", "tag_date", "weight", share_expr
    )


def focus_time_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Select each article's most mentioned date as its focus date."""
    dated = focus_time.dated_articles(
        Inputs(spark, folder).articles, focus_time.by_frequency
    )
    return dated.selectExpr(
        "article_id", "focus_time", "coalesce(mentions, 0) AS mentions"
    )


def focus_time_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Select each article's focus date, favouring dates that appear early and in the headline."""
    dated = focus_time.dated_articles(
        Inputs(spark, folder).articles, focus_time.by_position
    )
    return dated.select("article_id", "focus_time", "weight")


def free_form_focus_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each article's focus date under pattern-based and positional footer removal, with free-form dates."""
    return focus_time.compare_footer_rules(
        Inputs(spark, folder).articles, build_free_grammar()
    )


def focus_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the lag between focus date and publication date for each section."""
    return timing.profile_focus_lag(Inputs(spark, folder).articles)


def focus_time_method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often and by how much the two focus date rules disagree in each section."""
    return timing.get_focus_rule_agreement(Inputs(spark, folder).articles)


def approx_date_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the lag from the publication date for each kind of date phrase."""
    return timing.compute_lag_quantiles(
        focus_time.extract_resolved_dates(Inputs(spark, folder).articles)
    )
