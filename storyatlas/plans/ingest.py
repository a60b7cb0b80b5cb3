"""Jobs that move articles between the archive, tables, CSV trees and the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lower,
    regexp_replace,
    sha2,
    trim,
    when,
)

from storyatlas.execution import materialize
from storyatlas.operators import messages, scraped_csv
from storyatlas.operators.scraped_csv import ARTICLE_COLUMNS, ARTICLE_FIELDS
from storyatlas.operators.skew import with_group_stats
from storyatlas.operators.validation import validate, with_publication_date
from storyatlas.sources.feed import Topic
from storyatlas.sources.file_tree import Tree
from storyatlas.sources.selection import DateRange
from storyatlas.sources.store import CSV, Dataset, Store

ARCHIVE_ARTICLES = Dataset(
    "articles",
    f"file_path string, record_no int, file_section string, folder_date date, {ARTICLE_FIELDS}",
)
ARCHIVE_AS_CSV = Dataset(
    "articles", f"file_path string, record_no int, {ARTICLE_FIELDS}", CSV
)
ARCHIVE_QUARANTINE = Dataset(
    "quarantine", "file_path string, record_no int, reason string, rejected_text string"
)
MANIFEST = Dataset(
    "manifest",
    "file_path string, size_bytes bigint, sha256 string, first_copy string, status string, "
    "field_names array<string>, good_records bigint, bad_records bigint",
)
ACCEPTED = Dataset(
    "accepted",
    f"article_id bigint, source_path string, {ARTICLE_FIELDS}, scraped_at timestamp",
)
UNDECODABLE = Dataset(
    "quarantine",
    "message_id bigint, sent_at timestamp, status string, msg_value binary",
)
CSV_TREE = Dataset(
    "articles", f"article_id bigint, {ARTICLE_FIELDS}", CSV, ("year", "day", "section")
)


def scan_archive(
    archive: DataFrame, output: Store, dataset: Dataset = ARCHIVE_ARTICLES
) -> DataFrame:
    """Write the archive's valid records, across all CSV layouts, as one typed table ``articles``."""
    return output.publish(
        dataset, scraped_csv.good_records(scraped_csv.parse_archive(archive))
    )


def quarantine_archive(archive: DataFrame, output: Store) -> DataFrame:
    """Write the archive's rejected files and records, with the reason and raw text, to ``quarantine``."""
    return output.publish(
        ARCHIVE_QUARANTINE, scraped_csv.bad_records(scraped_csv.parse_archive(archive))
    )


def write_manifest(
    folder: str, output: Store, date_range: DateRange | None = None
) -> DataFrame:
    """Write ``manifest``: the size, checksum, layout and record counts of every file under a folder, CSV or not.

    ``first_copy`` is the smallest path with the same bytes. ``status`` is ``not_csv``, ``empty_file``, ``bad_header``
    or ``read``. Each file is read once, and only its statistics are shuffled; heavily duplicated content, such as an
    error page, does not become a hot key. If a file cannot be listed or opened, the job fails and the output is
    unchanged. If ``date_range`` is given, the manifest covers only the folders for those dates.
    """
    is_csv = col("file_path").endswith(scraped_csv.SUFFIX)
    files = (
        Tree.at(output.spark, folder, days=date_range)
        .read()
        .select(
            "file_path",
            length("content").cast("bigint").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
            when(is_csv, scraped_csv.file_text("content")).alias("file_text"),
        )
    )
    file_stats = materialize(scraped_csv.compute_file_stats(files, "file_text"))
    checksum_stats = file_stats.groupBy("sha256").agg(
        F.min("file_path").alias("first_copy"), count("*").alias("copies")
    )
    manifest = with_group_stats(file_stats, checksum_stats, ["sha256"], "copies")
    return output.publish(
        MANIFEST,
        manifest.withColumn("status", when(is_csv, col("status")).otherwise("not_csv")),
    )


def validate_articles(articles: DataFrame, output: Store) -> DataFrame:
    """Split stored articles into the typed table ``accepted`` and ``quarantine``. Returns all validation results."""
    validated = validate(articles)
    rejected = validated.filter("NOT accepted").drop("accepted")
    accepted = validated.filter("accepted").withColumn(
        "creation_date", col("publication_date")
    )
    output.replace({ACCEPTED: accepted, Dataset.like(rejected, "quarantine"): rejected})
    return validated.select(
        "article_id", "publication_date", "date_source", "problems", "accepted"
    )


def decode_messages(deliveries: DataFrame, output: Store) -> DataFrame:
    """Deduplicate and decode messages, writing undecodable ones with their raw bytes to ``quarantine``."""
    decoded = messages.decode(messages.deduplicate_messages(deliveries))
    output.replace({UNDECODABLE: decoded.filter("status != 'ok'")})
    return decoded.drop("msg_value")


def export_articles(articles: DataFrame, output: Store) -> DataFrame:
    """Write stored articles as CSV with headers, partitioned by year, day and category, then read them back."""
    category_slug = regexp_replace(lower(trim("category")), "[^a-z0-9]+", "-")
    records = with_publication_date(articles).withColumns(
        {
            "creation_date": col("publication_date"),
            "year": expr("coalesce(string(year(publication_date)), 'undated')"),
            "day": expr("coalesce(string(publication_date), 'undated')"),
            "section": when(
                length(category_slug).between(1, 100), category_slug
            ).otherwise("other"),
        }
    )
    return output.publish(CSV_TREE, records)


def feed_articles(deliveries: DataFrame) -> DataFrame:
    """Return the valid records of a recorded feed, after deduplicating its messages."""
    return scraped_csv.good_records(
        messages.parse_messages(
            messages.deduplicate_messages(deliveries).drop("deliveries")
        )
    )


def union_batches(
    stored_articles: DataFrame, archive: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Union stored, archived and feed articles as ``origin, source_id, record_no, seen_at`` and the article columns."""
    dated = with_publication_date(stored_articles).withColumn(
        "creation_date", col("publication_date")
    )
    archived = scraped_csv.good_records(scraped_csv.parse_archive(archive))

    def align_schema(
        df: DataFrame, origin: str, source_id: str, record_no: str, seen_at: str
    ) -> DataFrame:
        key_exprs = [
            f"'{origin}' AS origin",
            f"string({source_id}) AS source_id",
            f"{record_no} AS record_no",
        ]
        return df.selectExpr(*key_exprs, f"{seen_at} AS seen_at", *ARTICLE_COLUMNS)

    return (
        align_schema(dated, "stored", "article_id", "0", "scraped_at")
        .unionByName(
            align_schema(archived, "archive", "file_path", "record_no", "modified_at")
        )
        .unionByName(
            align_schema(
                feed_articles(deliveries), "feed", "message_id", "record_no", "sent_at"
            )
        )
    )


def archive_messages(archive: DataFrame) -> DataFrame:
    """Encode each CSV file as one message, regardless of its content. Returns ``file_path, msg_value``."""
    return scraped_csv.filter_csv_files(archive).select(
        "file_path", messages.encode("file_text").alias("msg_value")
    )


def publish_archive(archive: DataFrame, topic: Topic) -> DataFrame:
    """Publish each archived CSV file, or each part if it was read in parts, to the feed. Returns the messages."""
    encoded = archive_messages(archive)
    topic.publish(encoded)
    return encoded


def publish_payloads(payloads: DataFrame, topic: Topic) -> DataFrame:
    """Publish each row's ``payload`` to the feed. Returns the rows with their ``msg_value``."""
    encoded = payloads.withColumn("msg_value", messages.encode("payload"))
    topic.publish(encoded)
    return encoded
