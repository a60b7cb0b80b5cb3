"""Extract date mentions from articles and estimate focus time, the date that a story is about.

Articles require ``header, summary, detail`` and ``publication_date`` columns. Date phrases are extracted,
counted and ranked within each article's row, so computing the focus time needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from storyatlas.execution import prevent_broadcast
from storyatlas.functions import arrays, dates, text
from storyatlas.functions.dates import STANDARD_GRAMMAR, DateGrammar

# Article sections in reading order, as (name, column, weight of a date mentioned in the section).
SECTIONS = (
    ("Header", "header", 10),
    ("Summary", "summary", 5),
    ("Details", "detail", 2),
)

# Aggregate expressions over an article's time tags. Ties go to the earliest date. Each weight comes
# from a single division of two integers, so equal fractions give exactly equal weights.
MOST_MENTIONED_DAY = "min_by(tag_date, struct(-mentions, tag_date))"
HIGHEST_WEIGHT_DAY = "min_by(tag_date, struct(-weight, tag_date))"

FooterRule = Callable[[str], Column]

# Rules for detecting the publication footer: by its opening words, or as the second-to-last line.
FOOTER_RULES: dict[str, FooterRule] = {
    "wording": text.without_footer,
    "position": text.without_second_last_line,
}


@dataclass(frozen=True)
class FocusRule:
    """A rule that selects the date with the highest ``measure``, breaking ties by earliest date.

    ``value`` is a Spark SQL expression that scores a ``day`` struct: ``members`` is the mention count, and
    ``head`` holds the ``section_order`` and ``char_offset`` of the first mention.
    """

    measure: str
    value: str

    def choice(self, tags: str) -> str:
        """Build SQL for ``focus_time`` and its measure from per-section tag arrays; null if there are no tags."""
        mentions_sql = f"""flatten(transform({tags}, (own, section_order) -> transform(own, tag ->
            named_struct('tag_date', tag.tag_date, 'section_order', section_order, 'char_offset', tag.char_offset))))"""
        ranked_sql = f"""transform({arrays.group_by_field(mentions_sql, "tag_date")},
            day -> named_struct('rank', -({self.value}), 'chosen',
                named_struct('focus_time', day.head.tag_date, '{self.measure}', {self.value})))"""
        return f"array_min({ranked_sql}).chosen"


_SECTION_WEIGHT = f"array({', '.join(str(weight) for _, _, weight in SECTIONS)})[day.head.section_order]"
by_frequency = FocusRule("mentions", "bigint(day.members)")
by_position = FocusRule(
    "weight",
    f"{_SECTION_WEIGHT} * bigint(day.members) / greatest(day.head.char_offset, 1)",
)


def stack_sections(
    articles: DataFrame, footer_rule: FooterRule = text.without_footer
) -> DataFrame:
    """Unpivot the three text columns into one row per non-null section, stripping the footer from the body.

    Adds ``section, section_order, section_weight, section_text``.
    """
    rows = ", ".join(
        f"'{name}', {order}, {weight}, {column}"
        for order, (name, column, weight) in enumerate(SECTIONS)
    )
    return (
        articles.withColumn("detail", footer_rule("detail"))
        .selectExpr(
            "* EXCEPT (header, summary, detail)",
            f"stack(3, {rows}) AS (section, section_order, section_weight, section_text)",
        )
        .filter("section_text IS NOT NULL")
    )


def date_mentions(
    articles: DataFrame,
    grammar: DateGrammar = STANDARD_GRAMMAR,
    footer_rule: FooterRule = text.without_footer,
) -> DataFrame:
    """Return one row per date phrase, with its section columns, ``char_offset, phrase, kind`` and ``tag_date``.

    ``tag_date`` is null for invalid dates, and for relative phrases when the publication date is missing.
    """
    texts = articles.select(
        "article_id", "publication_date", "header", "summary", "detail"
    )
    mentions_sql = dates.extract_date_mentions("section_text", grammar)
    return stack_sections(texts, footer_rule).selectExpr(
        "* EXCEPT (section_text)", f"inline({mentions_sql})"
    )


def extract_resolved_dates(
    articles: DataFrame,
    grammar: DateGrammar = STANDARD_GRAMMAR,
    footer_rule: FooterRule = text.without_footer,
) -> DataFrame:
    """Return the date mentions that resolve to a valid date."""
    return date_mentions(articles, grammar, footer_rule).filter("tag_date IS NOT NULL")


def aggregate_time_tags(resolved_mentions: DataFrame) -> DataFrame:
    """Aggregate to one row per article and date, with ``mentions``, the first mention's position, and ``weight``.

    The weight is the first mention's section weight times the mention count, divided by its offset. The
    output is partitioned by article, so a downstream grouping by article needs no shuffle.
    """
    return (
        resolved_mentions.repartition("article_id")
        .groupBy("article_id", "publication_date", "tag_date")
        .agg(
            expr("count(*) AS mentions"),
            expr(
                "min(struct(section_order, char_offset, section, section_weight)) AS earliest"
            ),
        )
        .selectExpr(
            "* EXCEPT (earliest)",
            "earliest.section",
            "earliest.char_offset",
            "earliest.section_weight * mentions / greatest(earliest.char_offset, 1) AS weight",
        )
    )


def _with_tags(
    articles: DataFrame, texts: Column, rule: FocusRule, grammar: DateGrammar
) -> DataFrame:
    """Add ``tags`` (the resolved mentions per element of ``texts``) and the rule's ``focus_time`` and measure."""
    resolved_sql = f"filter({dates.extract_date_mentions('passage', grammar)}, mention -> mention.tag_date IS NOT NULL)"
    # Explode a single-element array so the optimizer doesn't repeat the extraction for each use of the result.
    return (
        articles.withColumn("tags", texts)
        .withColumn(
            "tags", explode(array(expr(f"transform(tags, passage -> {resolved_sql})")))
        )
        .selectExpr("*", f"inline(array({rule.choice('tags')}))")
    )


def dated_articles(
    articles: DataFrame,
    rule: FocusRule = by_frequency,
    grammar: DateGrammar = STANDARD_GRAMMAR,
    footer_rule: FooterRule = text.without_footer,
) -> DataFrame:
    """Add ``focus_time``, the rule's measure, and ``tags`` (an array of resolved mentions per section).

    Articles with no resolved mentions fall back to their publication date, with a null measure.
    """
    tagged = _with_tags(
        articles, array("header", "summary", footer_rule("detail")), rule, grammar
    )
    return tagged.withColumn("focus_time", coalesce("focus_time", "publication_date"))


def extract_dated_segments(
    articles: DataFrame, grammar: DateGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Return ``article_id, publication_date, focus_time, seg, segment, days`` for body segments that mention a date.

    ``days`` holds each ``tag_date`` with its first ``phrase``, and ``focus_time`` is the article's most mentioned date.
    Dates in the footer are ignored. Segments are parsed independently, so a phrase cannot contain a full stop.
    """
    texts = concat(
        array("header", "summary"), text.segments(text.without_footer("detail"))
    )
    mentions_sql = (
        "transform(own, tag -> named_struct('tag_date', tag.tag_date, 'tag', tag))"
    )
    days_sql = f"""transform({arrays.group_by_field(mentions_sql, "tag_date")},
        day -> named_struct('tag_date', day.head.tag_date, 'phrase', day.head.tag.phrase))"""
    segments_sql = "transform(segments, (segment, seg) -> struct(seg, segment, get(tags, seg + 2) AS own))"
    return (
        _with_tags(articles.filter("detail IS NOT NULL"), texts, by_frequency, grammar)
        .withColumn("segments", text.segments("detail"))
        .selectExpr(
            "article_id",
            "publication_date",
            "focus_time",
            f"inline({segments_sql}) AS (seg, segment, own)",
        )
        .filter("size(own) > 0")
        .selectExpr("* EXCEPT (own)", f"{days_sql} AS days")
    )


def compute_focus_times(
    articles: DataFrame,
    rule: FocusRule = by_frequency,
    grammar: DateGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Return ``article_id, focus_time`` and the rule's measure for each article with a resolved date mention."""
    focus_times = dated_articles(articles, rule, grammar).select(
        "article_id", "focus_time", rule.measure
    )
    return focus_times.filter(col(rule.measure).isNotNull())


def with_focus_time(articles: DataFrame, focus_times: DataFrame) -> DataFrame:
    """Left join the output of :func:`compute_focus_times`, defaulting ``focus_time`` to the publication date."""
    return articles.join(
        prevent_broadcast(focus_times), "article_id", "left"
    ).withColumn("focus_time", coalesce("focus_time", "publication_date"))


def compare_footer_rules(
    articles: DataFrame, grammar: DateGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Return ``article_id, footer_rule, mentions, by_frequency, by_position`` for every article and footer rule.

    Articles with no resolved mentions fall back to their publication date.
    """
    bodies = [
        struct(lit(name).alias("footer_rule"), rule("detail").alias("detail"))
        for name, rule in FOOTER_RULES.items()
    ]
    variants = articles.select(
        "article_id", "publication_date", "header", "summary", inline(array(*bodies))
    )
    variants = variants.withColumn("article_id", struct("article_id", "footer_rule"))
    focus_times = (
        aggregate_time_tags(extract_resolved_dates(variants, grammar, col))
        .groupBy("article_id")
        .agg(
            expr("sum(mentions) AS mentions"),
            expr(f"{MOST_MENTIONED_DAY} AS by_frequency"),
            expr(f"{HIGHEST_WEIGHT_DAY} AS by_position"),
        )
        .selectExpr("article_id.*", "* EXCEPT (article_id)")
    )
    return (
        articles.select(
            "article_id",
            "publication_date",
            explode(lit(list(FOOTER_RULES))).alias("footer_rule"),
        )
        .join(prevent_broadcast(focus_times), ["article_id", "footer_rule"], "left")
        .selectExpr(
            "article_id",
            "footer_rule",
            "coalesce(mentions, 0) AS mentions",
            *(
                f"coalesce({rule}, publication_date) AS {rule}"
                for rule in ("by_frequency", "by_position")
            ),
        )
    )
