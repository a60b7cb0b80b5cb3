"""Reports on news coverage by place and date, and on gaps in the dataset.

``located_articles`` is a DataFrame of articles with ``focus_location`` and ``publication_date`` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, expr, lit

from storyatlas.execution import materialize, prevent_broadcast
from storyatlas.functions import text
from storyatlas.operators import focus_time, places
from storyatlas.operators.gazetteer import Gazetteer


def build_place_timeline(located_articles: DataFrame) -> DataFrame:
    """Aggregate articles by ``focus_location`` and ``focus_time``, using the earliest published as the lead article."""
    return (
        located_articles.filter("focus_time IS NOT NULL")
        .groupBy("focus_location", "focus_time")
        .agg(
            expr("count(*) AS articles"),
            expr("count(DISTINCT link) AS links"),
            expr("min(publication_date) AS first_published"),
            expr("max(publication_date) AS last_published"),
            expr(
                "min(struct(publication_date IS NULL, publication_date, article_id, header)) AS lead"
            ),
        )
        .selectExpr(
            "* EXCEPT (lead)",
            "lead.article_id AS lead_article_id",
            "lead.header AS lead_header",
        )
    )


def build_region_rollup(located_articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Roll up article count, distinct link count and article share by place, district, province and overall."""
    counts = materialize(
        located_articles.selectExpr("focus_location AS place", "link")
        .transform(gazetteer.lookup("name", "province", "district").join, name="place")
        .rollup("province", "district", "place")
        .agg(expr("count(*) AS articles"), expr("count(DISTINCT link) AS links"))
    )
    level_expr = """CASE WHEN place IS NOT NULL THEN 'place' WHEN district IS NOT NULL THEN 'district'
        WHEN province IS NOT NULL THEN 'province' ELSE 'total' END AS level"""
    return (
        counts.selectExpr(level_expr, "*")
        .fillna("")
        .withColumn("share", col("articles") / counts.agg(F.max("articles")).scalar())
    )


def detect_place_bursts(
    located_articles: DataFrame,
    lookback_days: int = 28,
    burst_factor: int = 3,
    min_articles: int = 3,
) -> DataFrame:
    """Find days on which a place's article count is at least ``burst_factor`` times its trailing daily mean.

    A burst needs at least ``min_articles`` articles. Days whose lookback window starts before the dataset are excluded.
    """
    daily_counts = materialize(
        located_articles.filter("publication_date IS NOT NULL")
        .groupBy("focus_location", "publication_date")
        .agg(expr("count(*) AS articles"))
    )
    trailing_sum_expr = f"""coalesce(sum(articles) OVER (PARTITION BY focus_location ORDER BY unix_date(publication_date)
        RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING), 0)"""
    return (
        daily_counts.withColumn("history", expr(trailing_sum_expr))
        .filter(
            date_diff(
                "publication_date", daily_counts.agg(F.min("publication_date")).scalar()
            )
            >= lookback_days
        )
        .filter(
            f"articles >= {min_articles} AND articles * {lookback_days} >= {burst_factor} * history"
        )
        .selectExpr("* EXCEPT (history)", f"history / {lookback_days} AS baseline")
    )


def find_upcoming_dates(locations: DataFrame, time_tags: DataFrame) -> DataFrame:
    """Find the dates that each place's articles mentioned in advance, with the lead time in days."""
    return (
        time_tags.filter("tag_date > publication_date")
        .join(
            prevent_broadcast(locations.select("article_id", "focus_location")),
            "article_id",
        )
        .groupBy("focus_location", "tag_date")
        .agg(
            expr("count(*) AS articles"),
            expr("sum(mentions) AS mentions"),
            expr("min(publication_date) AS first_announced"),
        )
        .withColumn("notice_days", date_diff("tag_date", "first_announced"))
    )


def estimate_story_counts(
    articles: DataFrame, scores: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct links that mention each place, per month and overall (``period`` "all").

    Monthly HyperLogLog sketches are merged for the overall count. The default precision gives about 0.8% error.
    """
    return (
        articles.filter("link IS NOT NULL AND publication_date IS NOT NULL")
        .selectExpr(
            "article_id",
            "xxhash64(link) AS story",
            "left(string(publication_date), 7) AS month",
        )
        .join(prevent_broadcast(scores.filter("place IS NOT NULL")), "article_id")
        .groupBy("place", "month")
        .agg(expr(f"hll_sketch_agg(story, {precision_bits}) AS sketch"))
        .selectExpr("place", "explode(array(month, 'all')) AS period", "sketch")
        .groupBy("place", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS stories"))
    )


def compute_enrichment_yield(articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count articles per category at each enrichment stage: tokens, mentions, focus location and extracted date."""
    lexicon = gazetteer.lexicon
    words = articles.select(
        "article_id",
        "category",
        text.words(text.remove_soft_hyphens("detail")).alias("words"),
    )
    has_tokens_expr = f"exists(words, word -> NOT {lexicon.is_stop_word('lower(word)')}) AS has_tokens"
    focus_locations = places.select_focus_locations(
        places.score_locations(
            places.extract_place_mentions(articles, gazetteer), gazetteer
        )
    )
    date_counts = (
        focus_time.extract_resolved_dates(articles)
        .groupBy("article_id")
        .agg(expr("count(*) AS dates"))
    )
    return (
        lexicon.attach(words, "words")
        .selectExpr("article_id", "category", has_tokens_expr)
        .join(prevent_broadcast(focus_locations), "article_id", "left")
        .join(prevent_broadcast(date_counts), "article_id", "left")
        .groupBy("category")
        .agg(
            expr("count(*) AS articles"),
            expr("count_if(has_tokens) AS with_tokens"),
            expr("count(mentions) AS with_mentions"),
            expr("count(focus_location) AS located"),
            expr(
                "count_if(focus_location IS NOT NULL AND dates > 0) AS dated_from_text"
            ),
        )
    )


def find_missing_days(archive_records: DataFrame) -> DataFrame:
    """Find the gaps within the archive's date range in which a ``file_section`` has no valid articles."""
    covered_days = materialize(
        archive_records.filter("folder_date IS NOT NULL")
        .selectExpr("file_section", "folder_date AS day")
        .distinct()
    )
    start_date, end_date = covered_days.agg(F.min("day"), F.max("day")).first()
    day_window = "OVER (PARTITION BY file_section ORDER BY day)"
    return (
        covered_days.withColumns(
            {
                "span_start": lit(start_date).cast("date"),
                "span_end": lit(end_date).cast("date"),
            }
        )
        .selectExpr(
            "*",
            f"lag(day) {day_window} AS previous",
            f"lead(day) {day_window} AS following",
        )
        .selectExpr(
            "file_section",
            """stack(2, coalesce(previous + 1, span_start), day - 1,
                        day + 1, nvl2(following, NULL, span_end)) AS (first_day, last_day)""",
        )
        .filter("first_day <= last_day")
        .selectExpr("*", "date_diff(last_day, first_day) + 1 AS days")
    )
