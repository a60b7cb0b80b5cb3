"""Reports on the lag between an article's publication date and the dates it mentions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_diff, expr, percentile_approx

from storyatlas.execution import prevent_broadcast
from storyatlas.operators import focus_time


def profile_focus_lag(
    articles: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Return per-category counts of articles with a negative, zero or positive focus lag, and exact lag percentiles.

    Percentiles are computed from a histogram, so each category needs only one row per distinct lag.
    """
    return (
        articles.filter("publication_date IS NOT NULL")
        .join(prevent_broadcast(focus_time.compute_focus_times(articles)), "article_id")
        .groupBy("category", expr("date_diff(focus_time, publication_date) AS lag"))
        .agg(expr("count(*) AS articles"))
        .selectExpr(
            "*",
            "sum(articles) OVER (PARTITION BY category ORDER BY lag) AS so_far",
            "sum(articles) OVER (PARTITION BY category) AS total",
        )
        .groupBy("category")
        .agg(
            expr("sum(IF(lag < 0, articles, 0)) AS earlier"),
            expr("sum(IF(lag = 0, articles, 0)) AS same_day"),
            expr("sum(IF(lag > 0, articles, 0)) AS later"),
            *(
                expr(f"min(lag) FILTER (WHERE so_far * 100 >= total * {p}) AS lag_p{p}")
                for p in percentiles
            ),
        )
    )


def get_focus_rule_agreement(articles: DataFrame) -> DataFrame:
    """Compare the two focus date rules per category, over articles that mention at least two distinct dates."""
    gaps = (
        focus_time.aggregate_time_tags(focus_time.extract_resolved_dates(articles))
        .groupBy("article_id")
        .agg(
            expr("count(*) AS days_named"),
            expr(
                f"date_diff({focus_time.HIGHEST_WEIGHT_DAY}, {focus_time.MOST_MENTIONED_DAY}) AS gap"
            ),
        )
        .filter("days_named >= 2")
    )
    return (
        articles.join(prevent_broadcast(gaps), "article_id")
        .groupBy("category")
        .agg(
            expr("count(*) AS articles"),
            expr("count_if(gap = 0) AS agree"),
            expr("count_if(gap < 0) AS position_earlier"),
            expr("count_if(gap > 0) AS position_later"),
            expr("avg(abs(gap)) AS mean_gap_days"),
        )
    )


def compute_lag_quantiles(
    resolved_dates: DataFrame,
    percentiles: tuple[int, ...] = (1, 10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate lag percentiles in days per date phrase kind, with relative rank error ``1 / accuracy``."""
    percentiles_sql = f"array({', '.join(map(str, percentiles))})"
    lags = percentile_approx(
        date_diff("tag_date", "publication_date"),
        [p / 100 for p in percentiles],
        accuracy,
    )
    return (
        resolved_dates.filter("publication_date IS NOT NULL")
        .groupBy("kind")
        .agg(expr("count(*) AS mentions"), lags.alias("lags"))
        .selectExpr("*", f"posexplode({percentiles_sql}) AS (i, percentile)")
        .selectExpr("kind", "percentile", "mentions", "lags[i] AS lag_days")
    )
