"""Reports on related articles and story threads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from storyatlas.execution import materialize, prevent_broadcast
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.graph import connected_components
from storyatlas.operators.neighbours import find_nearest_neighbours
from storyatlas.operators.skew import with_group_stats
from storyatlas.operators.terms import Corpus
from storyatlas.reports.themes import drop_focus_location_terms


def related_articles(
    located_articles: DataFrame, corpus: Corpus, top_k: int = 3
) -> DataFrame:
    """Find each article's ``top_k`` nearest neighbours with the same ``focus_location`` and ``focus_time``."""
    group_cols = ["focus_location", "focus_time"]
    candidates = located_articles.dropna(subset=group_cols).select(
        "article_id", "link", *group_cols
    )
    return find_nearest_neighbours(
        corpus.vectors().join(prevent_broadcast(candidates), "article_id"),
        group_cols,
        top_k,
    )


def story_threads(
    located_articles: DataFrame,
    keywords: DataFrame,
    gazetteer: Gazetteer,
    max_gap_days: int = 3,
) -> DataFrame:
    """Build threads by linking dated articles that share a place and a ``topics`` term within ``max_gap_days``.

    To avoid generating all pairs, the dates of each place and keyword are sessionized and each article is
    linked only to the lowest article ID in each of its sessions. This yields the same connected components.
    """
    dated_articles = materialize(
        located_articles.filter("publication_date IS NOT NULL").selectExpr(
            "article_id", "focus_location", "publication_date AS day"
        )
    )
    article_terms = dated_articles.join(
        prevent_broadcast(keywords.selectExpr("article_id", "explode(topics) AS term")),
        "article_id",
    )
    article_terms = materialize(drop_focus_location_terms(article_terms, gazetteer))
    day_window = "OVER (PARTITION BY focus_location, term ORDER BY day)"
    anchors = (
        article_terms.groupBy("focus_location", "term", "day")
        .agg(expr("min(article_id) AS first_id"), expr("count(*) AS articles"))
        .selectExpr(
            "*",
            f"date_diff(day, lag(day) {day_window}) > {max_gap_days} AS follows_gap",
        )
        .selectExpr("*", f"count_if(follows_gap) {day_window} AS run")
        .selectExpr(
            "*", "min(first_id) OVER (PARTITION BY focus_location, term, run) AS anchor"
        )
    )
    edges = with_group_stats(
        article_terms, anchors, ["focus_location", "term", "day"], "articles"
    )
    components = connected_components(
        edges.selectExpr("article_id AS a", "anchor AS b").filter("a != b")
    )
    threaded_articles = dated_articles.join(
        prevent_broadcast(components.toDF("article_id", "component")),
        "article_id",
        "left",
    )
    threaded_articles = materialize(
        threaded_articles.withColumn("component", coalesce("component", "article_id"))
    )
    thread_stats = threaded_articles.groupBy("component").agg(
        expr("min(article_id) AS thread_id"),
        expr("count(*) AS thread_size"),
        expr("min(day) AS first_published"),
        expr("max(day) AS last_published"),
    )
    return with_group_stats(
        threaded_articles, thread_stats, ["component"], "thread_size"
    ).drop("component", "day")
