"""Queries that run the enrichment jobs end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.plans import enrich, events, ingest, revisions, updates
from storyatlas.queries.inputs import Inputs
from storyatlas.sources import tables


def enrich_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's located articles with their place, most mentioned date and consensus topic terms."""
    inputs = Inputs(spark, folder)
    return enrich.flatten(
        enrich.enrich_archive(inputs.archive, inputs.gazetteer, inputs.new_store())
    )


def extract_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract places, date tags and per-article topics from the archive, using a tagger fitted on stored articles."""
    inputs = Inputs(spark, folder)
    model_store = inputs.new_store()
    ProperNounTagger.fit(inputs.articles, inputs.lexicon).save(model_store)
    return enrich.extract_archive(
        inputs.archive,
        inputs.gazetteer,
        ProperNounTagger.load(model_store),
        inputs.new_store(),
    )


def enrich_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the located articles with a position-weighted focus date and the consensus topic terms of two models."""
    inputs = Inputs(spark, folder)
    return enrich.flatten(
        enrich.enrich_articles(inputs.articles, inputs.gazetteer, inputs.new_store())
    ).drop("picture")


def enrich_with_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Write the located articles with place, most mentioned date and keywords, partitioned by publication date."""
    inputs = Inputs(spark, folder)
    return enrich.enrich_to_table(inputs.articles, inputs.gazetteer, inputs.new_store())


def sink_enriched_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the located articles with their keywords as nested JSON records, then read them back."""
    inputs = Inputs(spark, folder)
    return enrich.enrich_articles(
        inputs.articles, inputs.gazetteer, inputs.new_store(), enrich.KEYWORDS
    )


def assemble_record(spark: SparkSession, folder: str) -> DataFrame:
    """Build a nested JSON record for each located article, with the date tags of each section."""
    inputs = Inputs(spark, folder)
    return enrich.write_records(
        enrich.build_tagged_records(inputs.articles, inputs.gazetteer),
        inputs.new_store(),
    )


def extract_dated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Extract sentences that mention both a place and a date, flagging pairs that match the article's focus."""
    inputs = Inputs(spark, folder)
    return events.write_events(inputs.articles, inputs.gazetteer, inputs.new_store())


def upsert_enriched_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the archive into the stored articles and return the latest enriched version of each link."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    updates.build_link_store(inputs.articles, inputs.gazetteer, store)
    return updates.merge_archive(inputs.archive, inputs.gazetteer, store).drop(
        "article_id", "file_path", "record_no"
    )


def link_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision of each story across all sources, flagging changes to the focus location or date."""
    inputs = Inputs(spark, folder)
    snapshots = ingest.union_batches(inputs.articles, inputs.archive, inputs.deliveries)
    return revisions.write_history(snapshots, inputs.gazetteer, inputs.new_store())


def incremental_archive_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the archive in two runs, split at the midpoint of the file modification times. Returns the ledger."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    midpoint = inputs.archive.selectExpr(
        "min(modified_at) + (max(modified_at) - min(modified_at)) / 2"
    ).scalar()
    updates.enrich_new_files(
        inputs.archive.filter(col("modified_at") <= midpoint), inputs.gazetteer, store
    )
    return updates.enrich_new_files(inputs.archive, inputs.gazetteer, store)


def relocate_after_gazetteer_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles whose focus location changes with the next version of the gazetteer."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    updates.build_location_table(inputs.articles, inputs.gazetteer, store)
    next_gazetteer = Gazetteer.load(
        inputs.table("gazetteer_next", tables.GAZETTEER_SCHEMA), inputs.lexicon
    )
    return updates.relocate(inputs.articles, next_gazetteer, store)
