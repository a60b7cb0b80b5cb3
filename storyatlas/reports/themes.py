"""Keyword and topic reports by place, by week and across the corpus."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from storyatlas.execution import materialize, with_session_conf, prevent_broadcast
from storyatlas.functions import text
from storyatlas.models.solvers import Nmf
from storyatlas.models.topics import TopicModel, fit_models
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.terms import Corpus, select_top_terms


def drop_focus_location_terms(df: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Drop rows whose ``term`` is a word in their ``focus_location`` name."""
    return (
        df.transform(gazetteer.lookup("name", "words").join, name="focus_location")
        .filter("NOT array_contains(words, term)")
        .drop("words")
    )


def get_place_keywords(
    locations: DataFrame, corpus: Corpus, gazetteer: Gazetteer, top_k: int = 10
) -> DataFrame:
    """Return each place's ``top_k`` terms by total TF-IDF weight, excluding words in its own name."""
    scores = (
        corpus.weights()
        .join(prevent_broadcast(locations), "article_id")
        .groupBy("focus_location", "term")
        .agg(expr("sum(weight) AS score"), expr("count(*) AS articles"))
    )
    if corpus.partitions:
        scores = with_session_conf(
            scores, {"spark.sql.shuffle.partitions": str(corpus.partitions)}
        )
    # Floating-point sums depend on the order of addition, so round them to keep the ranking deterministic.
    ranked_terms = select_top_terms(
        drop_focus_location_terms(scores, gazetteer),
        ["focus_location"],
        top_k,
        "round(score, 9) DESC",
    )
    return ranked_terms.select(
        "focus_location", "term_rank", "term", "score", "articles"
    )


def get_trending_terms(
    articles: DataFrame, corpus: Corpus, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` terms by week-over-week growth in article count, for each week after the first."""
    article_weeks = articles.filter("publication_date IS NOT NULL").selectExpr(
        "article_id", "trunc(publication_date, 'week') AS week_start"
    )
    weekly_counts = materialize(
        corpus.bags.join(prevent_broadcast(article_weeks), "article_id")
        .selectExpr("week_start", "explode(array_distinct(terms)) AS term")
        .groupBy("week_start", "term")
        .agg(expr("count(*) AS articles"))
        .join(prevent_broadcast(corpus.vocabulary.terms), "term", "left_semi")
    )
    week_window = "OVER (PARTITION BY term ORDER BY week_start)"
    weekly_growth = weekly_counts.selectExpr(
        "*",
        f"IF(lag(week_start) {week_window} = week_start - 7, lag(articles) {week_window}, 0) AS previous_articles",
    ).selectExpr("*", "(articles + 1) / (previous_articles + 1) AS growth")
    growth_after_first_week = weekly_growth.filter(
        col("week_start") > weekly_counts.agg(F.min("week_start")).scalar()
    )
    return select_top_terms(
        growth_after_first_week, ["week_start"], top_k, "growth DESC, articles DESC"
    ).select(
        "week_start", "term_rank", "term", "articles", "previous_articles", "growth"
    )


def get_place_topic_trends(
    located_articles: DataFrame, model: TopicModel, blocks: DataFrame
) -> DataFrame:
    """Compute the mean share of each topic per place and month."""
    article_months = located_articles.filter("publication_date IS NOT NULL").selectExpr(
        "article_id",
        "focus_location",
        "trunc(publication_date, 'month') AS month_start",
    )
    return (
        article_months.join(prevent_broadcast(model.shares(blocks)), "article_id")
        .selectExpr(
            "focus_location", "month_start", "posexplode(shares) AS (topic, share)"
        )
        .groupBy("focus_location", "month_start", "topic")
        .agg(expr("count(*) AS articles"), expr("avg(share) AS mean_share"))
        .withColumn("topic_term", model.topic_names()[col("topic")])
    )


def sweep_topic_counts(
    corpus: Corpus, topic_counts: tuple[int, ...] = (3, 5, 10, 20), terms: int = 5
) -> DataFrame:
    """Fit an NMF model per topic count and report its explained fraction, distinct top term count and passes."""
    _, models = fit_models(corpus, *map(Nmf, topic_counts))
    summaries = [
        model.heaviest_terms(terms).select(
            lit(topic_count).alias("topic_count"),
            lit(model.explained).cast("double").alias("explained"),
            expr("int(count(DISTINCT term)) AS distinct_terms"),
            lit(model.passes).alias("passes"),
        )
        for topic_count, model in zip(topic_counts, models)
    ]
    return reduce(DataFrame.union, summaries)


def find_frequent_tokens(
    articles: DataFrame, lexicon: Lexicon, frequency_denominator: int = 500
) -> DataFrame:
    """Find stop word candidates: tokens with a relative frequency of at least ``1 / frequency_denominator``.

    Raw words are counted first and each distinct word is normalized once, so exact counts cost no more than a sketch.
    """
    words = articles.select(
        explode(text.words(text.remove_soft_hyphens("detail"))).alias("word")
    )
    token_counts = materialize(
        lexicon.attach(words.groupBy("word").count(), "array(word)")
        .selectExpr(
            "count",
            f"explode({lexicon.base_forms(lexicon.content_words('array(word)'))}) AS token",
        )
        .groupBy("token")
        .agg(expr("sum(count) AS occurrences"))
    )
    return token_counts.withColumn(
        "total", token_counts.agg(F.sum("occurrences")).scalar()
    ).filter(f"occurrences * {frequency_denominator} >= total")
