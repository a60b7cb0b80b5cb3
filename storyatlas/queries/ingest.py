"""Queries that read, validate, convert and publish articles."""

from pyspark.sql import DataFrame, SparkSession

from storyatlas.operators import messages, scraped_csv
from storyatlas.plans import ingest
from storyatlas.queries.inputs import Inputs
from storyatlas.reports import coverage
from storyatlas.sources import tables


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid archive records from all CSV layouts into one typed table."""
    inputs = Inputs(spark, folder)
    return ingest.scan_archive(inputs.archive, inputs.new_store())


def sink_articles_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid archive records as clean CSV in a single layout and read them back."""
    inputs = Inputs(spark, folder)
    return ingest.scan_archive(
        inputs.archive, inputs.new_store(), ingest.ARCHIVE_AS_CSV
    )


def quarantine_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed archive files and records with a rejection reason, so they can be scraped again."""
    inputs = Inputs(spark, folder)
    return ingest.quarantine_archive(inputs.archive, inputs.new_store()).drop(
        "rejected_text"
    )


def archive_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges in which a section has no valid articles, for planning backfills."""
    return coverage.find_missing_days(
        scraped_csv.good_records(
            scraped_csv.parse_archive(Inputs(spark, folder).archive)
        )
    )


def validate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored article's publication date and any validation errors that would block enrichment."""
    inputs = Inputs(spark, folder)
    return ingest.validate_articles(
        inputs.table("articles", tables.ARTICLES_SCHEMA), inputs.new_store()
    )


def export_articles_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored articles as CSV files in date-based directories and read them back."""
    inputs = Inputs(spark, folder)
    return ingest.export_articles(
        inputs.table("articles", tables.ARTICLES_SCHEMA), inputs.new_store()
    )


def union_article_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored, archived and feed articles into one table."""
    inputs = Inputs(spark, folder)
    return ingest.union_batches(
        inputs.table("articles", tables.ARTICLES_SCHEMA),
        inputs.archive,
        inputs.deliveries,
    )


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and decode feed messages, returning the payload or failure reason for each."""
    inputs = Inputs(spark, folder)
    return ingest.decode_messages(inputs.deliveries, inputs.new_store())


def messages_to_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Read articles from the recorded feed in batch mode."""
    articles = ingest.feed_articles(Inputs(spark, folder).deliveries)
    return articles.select(
        "message_id", "record_no", "sent_at", *scraped_csv.ARTICLE_COLUMNS
    )


def publish_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each archive CSV file as one message and return the decoded messages."""
    inputs = Inputs(spark, folder)
    return messages.decode(
        ingest.publish_archive(inputs.archive, inputs.new_topic())
    ).drop("status")


def publish_article_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored articles as one CSV payload per source file."""
    inputs = Inputs(spark, folder)
    payloads = scraped_csv.rows_to_payloads(
        inputs.table("articles", tables.ARTICLES_SCHEMA)
    )
    return ingest.publish_payloads(payloads, inputs.new_topic()).drop("msg_value")


def rows_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the stored articles into CSV payloads of at most 25 records and 1 MB to fit a broker's size limit."""
    articles = Inputs(spark, folder).table("articles", tables.ARTICLES_SCHEMA)
    return scraped_csv.rows_to_payloads(articles, scraped_csv.MessageLimits())


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Republish deduplicated, decodable feed messages to a new topic and read their payloads back."""
    inputs = Inputs(spark, folder)
    decoded = messages.decode(messages.deduplicate_messages(inputs.deliveries))
    topic = inputs.new_topic()
    ingest.publish_payloads(decoded.filter("status = 'ok'"), topic)
    return messages.decode(
        tables.read_table(spark, topic.path, tables.FEED_MESSAGES_SCHEMA)
    ).select("payload")
