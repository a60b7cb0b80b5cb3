"""Reports on the place co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from storyatlas.operators.graph import page_rank
from storyatlas.operators.skew import materialize_balanced


def count_place_sets(scores: DataFrame) -> DataFrame:
    """Count articles per distinct sorted set of mentioned places, returning ``places, articles``.

    Duplicate stories are aggregated into one row, so their place pairs are generated only once.
    """
    return materialize_balanced(
        scores.filter("place IS NOT NULL")
        .groupBy("article_id")
        .agg(expr("sort_array(collect_list(place)) AS places"))
        .groupBy("places")
        .agg(expr("count(*) AS articles")),
        "places",
    )


def _count_shared_articles(place_sets: DataFrame, min_articles: int) -> DataFrame:
    """Count shared articles per place pair, keeping pairs with at least ``min_articles``.

    Exploded pairs stream directly into a partial aggregation, and set size is bounded by the gazetteer size.
    """
    return (
        place_sets.selectExpr("*", "posexplode(places) AS (i, place_a)")
        .selectExpr(
            "place_a",
            "explode(slice(places, i + 2, size(places))) AS place_b",
            "articles",
        )
        .groupBy("place_a", "place_b")
        .agg(expr("sum(articles) AS articles"))
        .filter(f"articles >= {min_articles}")
    )


def compute_cooccurrence(place_sets: DataFrame, min_articles: int = 2) -> DataFrame:
    """Return co-occurring place pairs with their ``lift``: the observed count over the count expected by chance."""
    place_counts = (
        place_sets.selectExpr("explode(places) AS place", "articles")
        .groupBy("place")
        .sum("articles")
    )
    total_articles = place_sets.agg(F.sum("articles").cast("double")).scalar()
    return (
        _count_shared_articles(place_sets, min_articles)
        .join(place_counts.toDF("place_a", "articles_a"), "place_a")
        .join(place_counts.toDF("place_b", "articles_b"), "place_b")
        .withColumn(
            "lift",
            col("articles") * total_articles / expr("double(articles_a) * articles_b"),
        )
        .select("place_a", "place_b", "articles", "lift")
    )


def compute_centrality(
    place_sets: DataFrame, min_articles: int = 2, damping: float = 0.85
) -> DataFrame:
    """Compute each place's ``neighbours`` and PageRank, with edges weighted by shared article count."""
    nodes = place_sets.selectExpr("explode(places) AS node").distinct()
    edges = _count_shared_articles(place_sets, min_articles).toDF("a", "b", "weight")
    return page_rank(nodes, edges, damping).toDF("place", "neighbours", "centrality")
