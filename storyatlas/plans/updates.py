"""Jobs that incrementally update persistent tables.

Each job commits its rows and its progress atomically, so an interrupted run
changes nothing, and the next run picks up the pending work.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from storyatlas.execution import broadcast_if_small, materialize, prevent_broadcast
from storyatlas.operators import focus_time, places, scraped_csv
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.skew import materialize_balanced
from storyatlas.sources.archive import ListedArchive
from storyatlas.sources.store import Dataset, Store

# A table with a row for each whole file, or a folder tree whose files may have any size.
Archive = DataFrame | ListedArchive


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each link by ``seen_at``. Ties prefer archive versions, then the highest id."""
    version_expr = """struct(seen_at, origin = 'archive' AS scanned, article_id, file_path, record_no,
        origin, header, focus_location, focus_time)"""
    return (
        versions.groupBy("link")
        .agg(expr(f"max({version_expr}) AS latest"), expr("sum(versions) AS versions"))
        .select("link", "latest.*", "versions")
    )


def _get_latest_revisions(locations: DataFrame) -> DataFrame:
    latest = expr("max(struct(revision, focus_location)) AS last")
    return locations.groupBy("article_id").agg(latest).select("article_id", "last.*")


_SOURCE_FIELDS = "origin string, seen_at timestamp, article_id bigint, file_path string, record_no int, header string"
LATEST = Dataset(
    "latest",
    f"link string, {_SOURCE_FIELDS}, focus_location string, focus_time date, versions bigint",
    merge=_get_latest_versions,
)
UNLINKED = Dataset("unlinked", _SOURCE_FIELDS)
MERGED_FILES = Dataset("merged_files", "file_path string, modified_at timestamp")

ENRICHED = Dataset(
    "enriched",
    f"file_path string, record_no int, focus_location string, focus_time date, {scraped_csv.ARTICLE_FIELDS}",
)
LEDGER = Dataset(
    "ledger",
    "file_path string, articles bigint, located bigint, first_focus_time date, last_focus_time date",
)

LOCATIONS = Dataset(
    "locations",
    "article_id bigint, focus_location string, revision int",
    merge=_get_latest_revisions,
)
RELOCATIONS = Dataset(
    "changes",
    "article_id bigint, old_location string, new_location string, change string, revision int",
)


def with_place_and_time(articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add ``focus_location``, and ``focus_time`` where there is a location."""
    dated = focus_time.dated_articles(articles).select(*articles.columns, "focus_time")
    enriched = dated.join(
        prevent_broadcast(places.find_article_locations(articles, gazetteer)),
        "article_id",
        "left",
    )
    return enriched.withColumn(
        "focus_time", expr("nvl2(focus_location, focus_time, NULL)")
    )


def _find_unprocessed_files(archive: Archive, processed: DataFrame) -> DataFrame:
    """Return the keys of the CSV files that are not in ``processed``, without reading file contents."""
    files = (
        archive.listing()
        if isinstance(archive, ListedArchive)
        else scraped_csv.filter_csv_files(archive)
    )
    join_key = struct(*processed.columns).alias("key")
    return materialize(
        files.select(join_key)
        .join(prevent_broadcast(processed.select(join_key)), "key", "left_anti")
        .select("key.*")
    )


def _read_archive_articles(archive: Archive, selected_files: DataFrame) -> DataFrame:
    """Read the articles in the selected files. For a table, a small selection is broadcast to avoid a shuffle."""
    if isinstance(archive, ListedArchive):
        files = archive.parts(selected_files)
    else:
        files = archive.join(
            broadcast_if_small(selected_files), "file_path", "left_semi"
        )
    records = scraped_csv.good_records(scraped_csv.parse_archive(files))
    return scraped_csv.as_articles(
        materialize_balanced(records, "file_path", "record_no"), "file_path"
    )


def _merge_versions(store: Store, versions: DataFrame, files: DataFrame) -> None:
    updates = materialize(
        versions.withColumn("versions", lit(1).cast("bigint")).select(*LATEST.columns)
    )
    store.merge(
        {
            LATEST: updates.filter("link IS NOT NULL"),
            UNLINKED: updates.filter("link IS NULL"),
            MERGED_FILES: files,
        }
    )


def build_link_store(
    articles: DataFrame, gazetteer: Gazetteer, store: Store
) -> DataFrame:
    """Create the table of the ``latest`` enriched version of each link. Does nothing if the store exists."""
    if store.next_number() == 0:
        versions = with_place_and_time(articles, gazetteer).selectExpr(
            "*",
            "'stored' AS origin",
            "scraped_at AS seen_at",
            "string(NULL) AS file_path",
            "int(NULL) AS record_no",
        )
        _merge_versions(store, versions, store.read(MERGED_FILES))
    return store.read(LATEST)


def merge_archive(archive: Archive, gazetteer: Gazetteer, store: Store) -> DataFrame:
    """Upsert the archive's articles by link. Previously merged files are skipped unless they have been modified."""
    unprocessed = _find_unprocessed_files(archive, store.read(MERGED_FILES))
    if not unprocessed.isEmpty():
        versions = with_place_and_time(
            _read_archive_articles(archive, unprocessed), gazetteer
        ).selectExpr(
            "* EXCEPT (article_id)",
            "'archive' AS origin",
            "modified_at AS seen_at",
            "bigint(NULL) AS article_id",
        )
        _merge_versions(store, versions, unprocessed)
    return store.read(LATEST)


def enrich_new_files(archive: Archive, gazetteer: Gazetteer, store: Store) -> DataFrame:
    """Append the located articles from files not yet in the ``ledger`` to ``enriched``. Returns the ledger."""
    unprocessed = _find_unprocessed_files(
        archive, store.read(LEDGER).select("file_path")
    )
    if not unprocessed.isEmpty():
        enriched = with_place_and_time(
            _read_archive_articles(archive, unprocessed), gazetteer
        )
        articles = materialize(enriched.select(*ENRICHED.columns))
        file_stats = articles.groupBy("file_path").agg(
            expr("count(*) AS articles"),
            expr("count(focus_location) AS located"),
            expr("min(focus_time) AS first_focus_time"),
            expr("max(focus_time) AS last_focus_time"),
        )
        ledger = unprocessed.join(
            prevent_broadcast(file_stats), "file_path", "left"
        ).fillna(0, ["articles", "located"])
        store.append(
            {ENRICHED: articles.filter("focus_location IS NOT NULL"), LEDGER: ledger}
        )
    return store.read(LEDGER)


def build_location_table(
    articles: DataFrame, gazetteer: Gazetteer, store: Store
) -> DataFrame:
    """Create the ``locations`` table that :func:`relocate` updates. Does nothing if the store exists."""
    if store.next_number() == 0:
        locations = places.with_focus_location(articles, gazetteer).withColumn(
            "revision", lit(0)
        )
        store.replace({LOCATIONS: locations, RELOCATIONS: store.read(RELOCATIONS)})
    return store.read(LOCATIONS)


def relocate(articles: DataFrame, gazetteer: Gazetteer, store: Store) -> DataFrame:
    """Recompute the stored locations with the given gazetteer, upserting only the rows that change.

    Returns this run's changes, which are also appended to ``changes``.
    """
    revision = store.next_number()
    old_locations = store.read(LOCATIONS).selectExpr(
        "article_id", "focus_location AS old_location"
    )
    new_locations = places.with_focus_location(articles, gazetteer).selectExpr(
        "article_id", "focus_location AS new_location"
    )
    change_type = "CASE WHEN old_location IS NULL THEN 'gained' WHEN new_location IS NULL THEN 'lost' ELSE 'moved' END"
    changes = materialize(
        old_locations.join(prevent_broadcast(new_locations), "article_id", "right")
        .filter("old_location IS DISTINCT FROM new_location")
        .selectExpr("*", f"{change_type} AS change", f"{revision} AS revision")
    )
    if not changes.isEmpty():
        store.merge(
            {
                LOCATIONS: changes.withColumnRenamed("new_location", "focus_location"),
                RELOCATIONS: changes,
            }
        )
    return changes.drop("revision")
