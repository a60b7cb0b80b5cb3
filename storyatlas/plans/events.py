"""Extract sentences that mention both a place and a date, making a story searchable beyond its focus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr

from storyatlas.execution import materialize, prevent_broadcast
from storyatlas.functions.dates import STANDARD_GRAMMAR, DateGrammar
from storyatlas.operators import focus_time, places
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.sources.store import Dataset, Store


def build_dated_events(
    articles: DataFrame,
    gazetteer: Gazetteer,
    rules: places.MatchRules = places.DEFAULT_RULES,
    grammar: DateGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Return one row for each pair of complete place name and date in each body segment.

    ``phrase`` is the segment's first phrase for that date, and ``is_focus`` is true if the place and date are the
    article's focus location and most mentioned date. Dates in the header, summary or footer produce no rows.

    Places and dates are both extracted map-side. The only text shuffled is the segments that mention a date, keyed
    by article and segment, so no place or date becomes a hot key. Places and dates are exploded after the shuffle.
    """
    if not rules.by_segment:
        raise ValueError("Events need places that are matched segment by segment.")
    mentions = materialize(places.extract_place_mentions(articles, gazetteer, rules))
    focus_locations = places.select_focus_locations(
        places.score_locations(mentions, gazetteer)
    )
    segment_places = (
        mentions.transform(gazetteer.places().join, label="label")
        .join(prevent_broadcast(focus_locations), "article_id")
        .groupBy("article_id", "seg", "focus_location")
        .agg(collect_set("place").alias("places"))
    )
    return (
        focus_time.extract_dated_segments(articles, grammar)
        .join(prevent_broadcast(segment_places), ["article_id", "seg"])
        .withColumn("place", explode("places"))
        .selectExpr("*", "inline(days)")
        .withColumn(
            "is_focus", expr("place = focus_location AND tag_date = focus_time")
        )
        .select(
            "article_id",
            "seg",
            "place",
            "tag_date",
            "phrase",
            "segment",
            "publication_date",
            "is_focus",
        )
    )


def write_events(
    articles: DataFrame,
    gazetteer: Gazetteer,
    output: Store,
    rules: places.MatchRules = places.DEFAULT_RULES,
) -> DataFrame:
    """Write the result of :func:`build_dated_events` as the table ``events``."""
    events = build_dated_events(articles, gazetteer, rules)
    return output.publish(Dataset.like(events, "events"), events)
