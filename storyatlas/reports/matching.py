"""Place matching diagnostics for maintaining the gazetteer and tuning thresholds."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, struct

from storyatlas.execution import run_concurrently, materialize, prevent_broadcast
from storyatlas.functions import similarity, text
from storyatlas.operators import places
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.graph import connected_components
from storyatlas.operators.places import DEFAULT_RULES, MATCH_COLUMNS, MatchRules
from storyatlas.operators.tokens import clean_tokens


def summarize_first_word_matches(
    articles: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Fuzzy-match distinct candidates to names on the first word, returning ``token, name, ratio, occurrences``."""
    candidates = (
        clean_tokens(
            articles.select("detail"),
            gazetteer.lexicon,
            is_candidate=rules.is_candidate,
        )
        .filter("is_candidate")
        .groupBy("token")
        .agg(expr("count(*) AS occurrences"))
    )
    return (
        places.match_first_words(candidates, gazetteer, rules)
        .transform(gazetteer.lookup("words[0] AS word", "name").join, word="word")
        .select("token", "name", "ratio", "occurrences")
    )


def _extract_dateline_labels(articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return one row per slash-separated dateline part, with its ``label`` and gazetteer ``place``, if any."""
    dateline_parts = articles.select(
        "article_id", "publication_date", text.dateline("detail").alias("dateline")
    ).selectExpr("*", "explode(split(lower(dateline), '/')) AS piece")
    return (
        gazetteer.lexicon.with_tokens(dateline_parts, "words", "piece")
        .selectExpr(
            "article_id",
            "publication_date",
            "dateline",
            "array_join(words, ' ') AS label",
        )
        .transform(gazetteer.places().join, "left", label="label")
    )


def get_dateline_agreement(
    articles: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """For each article with a dateline, return its known dateline places and whether the focus location matches one."""
    outcome_expr = """CASE WHEN size(dateline_places) = 0 THEN 'unknown_dateline'
        WHEN focus_location IS NULL THEN 'unlocated'
        WHEN array_contains(dateline_places, focus_location) THEN 'agree' ELSE 'differ' END AS outcome"""
    return (
        _extract_dateline_labels(articles, gazetteer)
        .groupBy("article_id", "dateline")
        .agg(expr("sort_array(collect_set(place)) AS dateline_places"))
        .join(
            prevent_broadcast(
                places.find_article_locations(articles, gazetteer, rules)
            ),
            "article_id",
            "left",
        )
        .selectExpr("*", outcome_expr)
    )


def find_unknown_places(
    articles: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find dateline labels missing from the gazetteer, with total and unlocated article counts for each."""
    return (
        _extract_dateline_labels(articles, gazetteer)
        .filter("place IS NULL AND label != ''")
        .select("article_id", "publication_date", "label")
        .distinct()
        .join(
            prevent_broadcast(
                places.find_article_locations(articles, gazetteer, rules)
            ),
            "article_id",
            "left",
        )
        .groupBy("label")
        .agg(
            expr("count(*) AS articles"),
            expr("count_if(focus_location IS NULL) AS unlocated"),
            expr("min(publication_date) AS first_seen"),
            expr("max(publication_date) AS last_seen"),
        )
    )


def find_spelling_variants(
    articles: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find the non-canonical spellings that matched each place."""
    matches = places.match_phrases(articles, gazetteer, rules).selectExpr(
        *MATCH_COLUMNS, "concat_ws(' ', token, slice(after, 1, span - 1)) AS written"
    )
    return (
        places.drop_overlaps(matches)
        .filter("written != label")
        .transform(gazetteer.places().join, label="label")
        .groupBy("place", "written")
        .agg(
            expr("count(*) AS mentions"),
            expr("count(DISTINCT article_id) AS articles"),
            expr("min(article_id) AS first_article_id"),
        )
    )


def sweep_thresholds(
    articles: DataFrame,
    gazetteer: Gazetteer,
    thresholds: tuple[int, ...] = (85, 90, 95, 100),
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the locations gained, lost or changed at each first-word threshold, using ``rules`` as the baseline.

    Matching runs once at the lowest threshold, and higher thresholds filter those matches. An article is scored
    only at thresholds above which it loses a match; the others reuse the result of the next higher scored threshold.
    """
    all_thresholds = sorted({*thresholds, rules.first_word_ratio})
    when_clauses = " ".join(
        f"WHEN ratio >= {threshold} THEN {threshold}"
        for threshold in reversed(all_thresholds)
    )

    def build_result_expr(threshold: int) -> str:
        return f"coalesce({', '.join(f'at[{candidate}]' for candidate in all_thresholds if candidate >= threshold)})"

    matches = (
        places.match_phrases(
            articles, gazetteer, replace(rules, first_word_ratio=all_thresholds[0])
        )
        .selectExpr(*MATCH_COLUMNS, "ratio", f"CASE {when_clauses} END AS reached")
        .withColumn(
            "thresholds", expr("collect_set(reached) OVER (PARTITION BY article_id)")
        )
        .withColumn("threshold", explode("thresholds"))
        .filter("ratio >= threshold")
        .withColumn("article_id", struct("article_id", "threshold"))
        .select(*MATCH_COLUMNS)
    )
    focus_locations = places.select_focus_locations(
        places.score_locations(places.drop_overlaps(matches), gazetteer)
    )
    results_by_article = focus_locations.groupBy("article_id.article_id").agg(
        expr(
            "map_from_entries(collect_list(struct(article_id.threshold, struct(focus_location, mentions)))) AS at"
        )
    )
    baseline_expr = f"{build_result_expr(rules.first_word_ratio)}.focus_location"
    metric_exprs = [
        f"""struct({threshold} AS threshold,
            coalesce(sum({build_result_expr(threshold)}.mentions), 0) AS mentions,
            count({build_result_expr(threshold)}.focus_location) AS located,
            count_if({build_result_expr(threshold)}.focus_location IS NOT NULL AND {baseline_expr} IS NULL) AS gained,
            count_if({build_result_expr(threshold)}.focus_location IS NULL AND {baseline_expr} IS NOT NULL) AS lost,
            count_if({build_result_expr(threshold)}.focus_location != {baseline_expr}) AS moved)"""
        for threshold in thresholds
    ]
    return results_by_article.selectExpr(
        f"array({', '.join(metric_exprs)}) AS figures"
    ).selectExpr("inline(figures)")


def find_confusable_names(
    gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find ordered name pairs where the first, treated as input text, fuzzy-matches every word of the second."""
    candidates = gazetteer.names.selectExpr(
        "name", "words[0] AS token", "slice(words, 2, size(words)) AS after"
    )
    name_lookup = gazetteer.lookup(
        "words[0] AS word",
        "name AS other_name",
        "slice(words, 2, size(words)) AS later_words",
    )
    within_edit_distance_expr = similarity.edits_allow(
        "text", "later", rules.later_word_ratio
    )
    ratios_expr = f"zip_with(after, later_words, (text, later) -> IF({within_edit_distance_expr}, {similarity.ratio('text', 'later')}, 0))"
    return (
        places.match_first_words(candidates, gazetteer, rules)
        .transform(name_lookup.join, word="word")
        .filter("name != other_name AND size(after) = size(later_words)")
        .selectExpr(
            "name",
            "other_name",
            "ratio",
            f"explode(array(coalesce(array_min({ratios_expr}), 100))) AS later_ratio",
        )
        .filter(f"later_ratio >= {rules.later_word_ratio}")
        .selectExpr("name", "other_name", "least(ratio, later_ratio) AS lowest_ratio")
    )


def cluster_name_variants(
    locations: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster similarly spelled names into connected components and count articles per name and cluster."""
    clusters, article_counts = run_concurrently(
        lambda: connected_components(
            find_confusable_names(gazetteer, rules).selectExpr(
                "name AS a", "other_name AS b"
            )
        ),
        lambda: materialize(
            locations.groupBy(col("focus_location").alias("name")).count()
        ),
    )
    clustered_names = (
        gazetteer.names.join(clusters.toDF("name", "cluster"), "name", "left")
        .join(article_counts, "name", "left")
        .selectExpr(
            "name",
            "coalesce(cluster, name) AS cluster",
            "coalesce(count, 0) AS articles",
        )
    )
    cluster_stats = clustered_names.groupBy("cluster").agg(
        expr("min_by(name, struct(-articles, name)) AS main_name"),
        expr("count(*) AS cluster_size"),
        expr("sum(articles) AS cluster_articles"),
    )
    return clustered_names.join(cluster_stats, "cluster").drop("cluster")
