"""Build each story's revision history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from storyatlas.execution import run_concurrently, materialize, prevent_broadcast
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.numbering import with_row_index
from storyatlas.operators.skew import materialize_balanced, with_group_stats
from storyatlas.plans.updates import with_place_and_time
from storyatlas.sources.store import Dataset, Store

HISTORY = Dataset(
    "history",
    "link string, revision bigint, sightings bigint, valid_from timestamp, valid_to timestamp, is_current boolean, "
    "focus_location string, focus_time date, focus_changed boolean",
)


def _with_offset_row(
    df: DataFrame, index_column: str, offset: int, name: str, source: DataFrame
) -> DataFrame:
    """Add the ``source`` row at ``index_column + offset`` as the struct ``name``: a join-based lag or lead."""
    shifted = source.selectExpr(
        f"{index_column} - ({offset}) AS {index_column}", f"struct(*) AS {name}"
    )
    return df.join(prevent_broadcast(shifted), index_column, "left")


def _find_revision_starts(articles: DataFrame) -> DataFrame:
    """Return each revision's first snapshot. ``sighting_no`` indexes all snapshots, and ``run_no`` all revisions."""
    snapshots = articles.selectExpr(
        "struct(link, seen_at, article_id) AS sighting",
        "sha2(to_json(transform(array(header, summary, detail), part -> coalesce(part, ''))), 256) AS wording",
    )
    indexed = with_row_index(snapshots, "sighting", "sighting_no").select(
        "sighting_no", "sighting.*", "wording"
    )
    revision_starts = _with_offset_row(
        indexed, "sighting_no", -1, "earlier", indexed
    ).filter("earlier IS NULL OR earlier.link != link OR earlier.wording != wording")
    return with_row_index(
        revision_starts.drop("earlier", "wording"), "sighting_no", "run_no"
    )


def write_history(
    snapshots: DataFrame, gazetteer: Gazetteer, output: Store
) -> DataFrame:
    """Write ``history``: for each link, one row per run of consecutive snapshots with identical text.

    ``snapshots`` is the output of ``ingest.union_batches``. A revision takes the place and date of its first
    snapshot, and is valid until the next revision. Adjacent rows are joined on a global row index instead of using
    a window partitioned by link, because one link, such as a consent page, can account for a large share of the rows.
    """
    key_columns = ["origin", "source_id", "record_no"]
    articles = materialize_balanced(
        snapshots.filter("link IS NOT NULL"), *key_columns
    ).withColumns(
        {"article_id": struct(*key_columns), "publication_date": col("creation_date")}
    )
    focus = with_place_and_time(articles, gazetteer).select(
        "article_id", "focus_location", "focus_time"
    )
    revisions, focus, snapshot_count = run_concurrently(
        lambda: _find_revision_starts(articles),
        lambda: materialize(focus),
        articles.count,
    )
    revisions = materialize(
        revisions.join(prevent_broadcast(focus), "article_id").drop("article_id")
    )
    link_stats = revisions.groupBy("link").agg(
        expr("min(run_no) AS first_run"), expr("count(*) AS runs")
    )
    with_link_stats = with_group_stats(revisions, link_stats, ["link"], "runs")
    history = _with_offset_row(
        _with_offset_row(with_link_stats, "run_no", -1, "earlier", revisions),
        "run_no",
        1,
        "later",
        revisions,
    )
    same_focus = "earlier.focus_location <=> focus_location AND earlier.focus_time <=> focus_time"
    return output.publish(
        HISTORY,
        history.selectExpr(
            "*",
            "run_no - first_run + 1 AS revision",
            f"coalesce(later.sighting_no, {snapshot_count}) - sighting_no AS sightings",
            "seen_at AS valid_from",
            "IF(later.link = link, later.seen_at, NULL) AS valid_to",
            "later.link IS DISTINCT FROM link AS is_current",
            f"run_no > first_run AND NOT ({same_focus}) AS focus_changed",
        ),
    )
