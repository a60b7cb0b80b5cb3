"""Queries and diagnostics for each stage of place matching, from gazetteer loading to focus location selection."""

from pyspark.sql import DataFrame, SparkSession

from storyatlas.operators import places
from storyatlas.operators.gazetteer import clean_names, collect_areas_by_name
from storyatlas.plans import enrich
from storyatlas.queries.inputs import Inputs
from storyatlas.reports import matching
from storyatlas.sources import tables


def load_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct place names, normalized the same way as article text."""
    inputs = Inputs(spark, folder)
    return clean_names(
        inputs.table("gazetteer", tables.GAZETTEER_SCHEMA), inputs.lexicon
    ).drop("province", "district")


def place_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the tokens that may start a place name."""
    inputs = Inputs(spark, folder)
    return places.extract_place_candidates(inputs.articles, inputs.gazetteer).select(
        "article_id", "seg", "pos", "token"
    )


def fuzzy_gazetteer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-join distinct candidate tokens to gazetteer names on the first word."""
    inputs = Inputs(spark, folder)
    return matching.summarize_first_word_matches(inputs.articles, inputs.gazetteer)


def extend_phrase_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Extend first-word matches over the following tokens and return all full, partial and gapped labels."""
    inputs = Inputs(spark, folder)
    return places.find_label_alternatives(inputs.articles, inputs.gazetteer)


def longest_match(spark: SparkSession, folder: str) -> DataFrame:
    """Select the longest label at each start token, before overlaps are dropped."""
    inputs = Inputs(spark, folder)
    matches = places.match_phrases(inputs.articles, inputs.gazetteer)
    return places.keep_longest_matches(
        matches.select("article_id", "seg", "pos", "name", "label", "span")
    )


def drop_overlapping_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest matches, dropping those that overlap an earlier accepted match."""
    inputs = Inputs(spark, folder)
    return places.extract_place_mentions(inputs.articles, inputs.gazetteer).drop(
        "points"
    )


def header_context_match(spark: SparkSession, folder: str) -> DataFrame:
    """Flag mentions with a neighbouring token that appears in the headline."""
    inputs = Inputs(spark, folder)
    mentions = places.extract_place_mentions(inputs.articles, inputs.gazetteer)
    return mentions.selectExpr(
        "* EXCEPT (span, points)",
        f"points = {places.DEFAULT_RULES.echo_points} AS boosted",
    )


def place_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each article's place mentions, boosting those whose context matches the headline."""
    inputs = Inputs(spark, folder)
    return places.extract_place_mentions(inputs.articles, inputs.gazetteer)


def location_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the labels in each article and resolve complete labels to gazetteer places."""
    return Inputs(spark, folder).scores()


def validate_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scored labels that are complete gazetteer names."""
    return (
        Inputs(spark, folder)
        .scores()
        .filter("place IS NOT NULL")
        .select("article_id", "label", "place", "score")
    )


def focus_location(spark: SparkSession, folder: str) -> DataFrame:
    """Select the top-ranked place for each article with mentions, or null if no mention is a complete name."""
    return places.select_focus_locations(Inputs(spark, folder).scores())


def locate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's focus location, or null if it has none."""
    inputs = Inputs(spark, folder)
    return enrich.locate_articles(inputs.articles, inputs.gazetteer, inputs.new_store())


def locate_by_proper_nouns(spark: SparkSession, folder: str) -> DataFrame:
    """Find each article's focus location from its proper nouns, including lowercase ones."""
    inputs = Inputs(spark, folder)
    return enrich.locate_by_proper_nouns(
        inputs.articles, inputs.gazetteer, inputs.new_store()
    )


def resolve_place_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each located article's district and province, using its other places to disambiguate shared names."""
    inputs = Inputs(spark, folder)
    return places.resolve_namesakes(
        inputs.scores(),
        collect_areas_by_name(inputs.table("gazetteer", tables.GAZETTEER_SCHEMA)),
    )


def filter_located(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles with a focus location, which proceed to date and topic enrichment."""
    return (
        Inputs(spark, folder)
        .located()
        .select("article_id", "focus_location", "publication_date", "header", "link")
    )


def dateline_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each article's focus location matches a place in its dateline."""
    inputs = Inputs(spark, folder)
    return matching.get_dateline_agreement(inputs.articles, inputs.gazetteer)


def unknown_place_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched dateline labels as candidates for the gazetteer."""
    inputs = Inputs(spark, folder)
    return matching.find_unknown_places(inputs.articles, inputs.gazetteer)


def place_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """List the spelling variants that fuzzy matching accepted for each place."""
    inputs = Inputs(spark, folder)
    return matching.find_spelling_variants(inputs.articles, inputs.gazetteer)


def match_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how focus locations change across first-word similarity thresholds."""
    inputs = Inputs(spark, folder)
    return matching.sweep_thresholds(inputs.articles, inputs.gazetteer)


def gazetteer_confusable_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find gazetteer names that the matcher would accept as a full match for another name."""
    return matching.find_confusable_names(Inputs(spark, folder).gazetteer)


def gazetteer_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster gazetteer names by spelling similarity and count articles per name and cluster."""
    inputs = Inputs(spark, folder)
    return matching.cluster_name_variants(inputs.locations(), inputs.gazetteer)
