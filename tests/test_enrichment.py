"""Tests for enrichment scans and shuffles, proper noun tagging, free-form dates and positional footer removal."""

import math
import re
import time
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import lit

from storyatlas.functions import text
from storyatlas.functions.dates import DateForm, DateGrammar, build_free_grammar
from storyatlas.models.article_topics import per_article_topics
from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.operators import focus_time, places, scraped_csv
from storyatlas.operators.gazetteer import Gazetteer, collect_areas_by_name
from storyatlas.operators.validation import with_publication_date
from storyatlas.plans import enrich, events
from storyatlas.queries import dates, enrichment
from storyatlas.queries import places as place_queries
from storyatlas.queries.inputs import Inputs
from storyatlas.sources import tables
from tests.support import (
    make_articles,
    data_folder,
    make_df,
    capture_query_plans,
    rows_of,
)


@pytest.fixture(scope="module")
def larger(spark):
    return Inputs(spark, data_folder("sf0.01"))


def agreement_rate(actual: dict, expected: dict) -> float:
    return sum(actual[key] == place for key, place in expected.items()) / len(expected)


def find_operators_with_body(plans: list, name: str) -> list[str]:
    """Return the details of each operator with the given name that references the article body column."""
    return [
        details
        for plan in plans
        for op, details in plan
        if op == name and re.search(r"\bdetails?#", details)
    ]


@pytest.mark.parametrize(
    "job, recipe, waits",
    [
        (enrich.enrich_articles, enrich.BROAD_CONSENSUS, True),
        (enrich.enrich_to_table, enrich.KEYWORDS, True),
        (enrich.enrich_articles, enrich.STANDALONE, False),
    ],
    ids=["corpus topics", "split by day", "own topics"],
)
def test_job_scans_body_twice_and_shuffles_it_once(spark, folder, job, recipe, waits):
    inputs = Inputs(spark, folder)
    source_articles = with_publication_date(
        inputs.table("articles", tables.ARTICLES_SCHEMA)
    )
    gazetteer = inputs.gazetteer
    plans = capture_query_plans(
        spark, lambda: job(source_articles, gazetteer, inputs.new_store(), recipe)
    )
    is_input_scan = [
        "articles.parquet" in details
        for details in find_operators_with_body(plans, "Scan")
    ]
    assert sorted(is_input_scan) == [False] * waits + [True] * 2
    assert len(find_operators_with_body(plans, "Exchange")) == 1

    # Dates and terms are each extracted by a single operator, downstream of the location join.
    for marker in ("yesterday|tomorrow", text.WORD_CHARACTER * 2):
        ((plan, i),) = [
            (plan, i)
            for plan in plans
            for i, (_, details) in enumerate(plan)
            if marker in details
        ]
        upstream_ops = [op for op, _ in plan[i:]]
        assert "Exchange" not in upstream_ops[: upstream_ops.index("SortMergeJoin")]
        assert "focus_location#" in plan[i + upstream_ops.index("SortMergeJoin") - 1][1]


@pytest.mark.parametrize("job", [enrich.enrich_articles, enrich.enrich_to_table])
def test_keyword_extraction_does_not_shuffle_terms(spark, folder, job):
    inputs = Inputs(spark, folder)
    articles = inputs.articles
    gazetteer = inputs.gazetteer
    plans = capture_query_plans(
        spark, lambda: job(articles, gazetteer, inputs.new_store(), enrich.KEYWORDS)
    )
    shuffle_details = " ".join(
        details for plan in plans for op, details in plan if op == "Exchange"
    )
    assert "detail#" in shuffle_details and not re.search(
        r"\b(terms|tf|raw_weight|topics)#", shuffle_details
    )


def test_extract_archive_parses_once_and_scans_bodies_twice(spark, folder):
    inputs = Inputs(spark, folder)
    files = inputs.table("archive_files", tables.ARCHIVE_FILES_SCHEMA)
    gazetteer = inputs.gazetteer
    tagger = ProperNounTagger.fit(inputs.articles, inputs.lexicon)
    plans = capture_query_plans(
        spark,
        lambda: enrich.extract_archive(files, gazetteer, tagger, inputs.new_store()),
    )
    assert (
        sum(
            op == "Scan" and "file_text#" in details
            for plan in plans
            for op, details in plan
        )
        == 1
    )
    assert [
        len(find_operators_with_body(plans, op)) for op in ("Scan", "Exchange")
    ] == [2, 1]


def test_skips_date_extraction_for_articles_without_location(spark, gazetteer):
    failing_grammar = DateGrammar(
        (DateForm("alarm", "today", "date(raise_error('a date was read'))"),),
        ("today",),
    )
    articles = make_articles(
        spark, ["Nowhere today", "Lahore", "Lahore today"]
    ).withColumns(dict.fromkeys(["link", "category", "pic_url"], lit("")))
    for job in (enrich.enrich, enrich.enrich_by_day):
        assert (
            rows_of(
                job(
                    articles.filter("article_id < 2"),
                    gazetteer,
                    enrich.EnrichmentConfig(date_grammar=failing_grammar),
                )
            )
            != []
        )
    with pytest.raises(Exception, match="a date was read"):
        enrich.enrich(
            articles,
            gazetteer,
            enrich.EnrichmentConfig(date_grammar=failing_grammar, topics=None),
        ).collect()


def test_dated_events_match_expected_rows(spark, gazetteer):
    bodies = [
        "LAHORE: Talks on May 2 in Karachi and Lahore, from 2 May to TODAY? Lahore alone. Only May 2. New road, May 3",
        "Rawal\N{SOFT HYPHEN}pindi met May 9 and May 9\nPublished in Karachi, May 4",
        "Lahore on February 30",
        None,
    ]
    articles = make_articles(
        spark, bodies, header="Today, today", published=date(2024, 3, 20)
    )
    today = date(2024, 3, 20)
    may_2 = date(2024, 5, 2)
    may_9 = date(2024, 5, 9)
    sentence = bodies[0].partition("?")[0]
    assert rows_of(
        events.build_dated_events(articles, gazetteer).drop("publication_date")
    ) == [
        (0, 0, "karachi", today, "TODAY", sentence, False),
        (0, 0, "karachi", may_2, "May 2", sentence, False),
        (0, 0, "lahore", today, "TODAY", sentence, True),
        (0, 0, "lahore", may_2, "May 2", sentence, False),
        (1, 0, "karachi", may_9, "May 9", bodies[1], False),
        (1, 0, "rawalpindi", may_9, "May 9", bodies[1], False),
    ]


def test_date_extraction_scales_to_many_dates_in_one_body(spark):
    def measure_runtime(count: int) -> float:
        start_time = time.monotonic()
        articles = make_articles(
            spark, ["x today, May 1." * count + " May 1"], published=date(2024, 3, 20)
        )
        result = focus_time.dated_articles(articles).selectExpr(
            "mentions", "element_at(tags[2], -1).char_offset"
        )
        assert result.first() == (count + 1, 15 * count + 1)
        assert focus_time.extract_dated_segments(articles).count() == count + 1
        return time.monotonic() - start_time

    assert measure_runtime(10) + 20 > measure_runtime(50_000)


def test_location_matching_scales_to_long_capitalised_tokens(spark, gazetteer):
    def measure_runtime(length: int) -> float:
        start_time = time.monotonic()
        articles = make_articles(
            spark, [f"Lahore K{'é' * length} Lahore. New K{'a' * length}"]
        )
        assert rows_of(places.find_article_locations(articles, gazetteer)) == [
            (0, "lahore")
        ]
        return time.monotonic() - start_time

    assert measure_runtime(10) + 10 > measure_runtime(1_000_000)


def test_proper_noun_locations_match_baseline_and_include_lowercase_mentions(
    spark, larger
):
    actual = place_queries.locate_by_proper_nouns(spark, larger.folder).collect()
    assert len(actual) == larger.articles.count()
    assert (
        agreement_rate(
            dict(row[:2] for row in actual), dict(larger.locations().collect())
        )
        >= 0.9
    )
    assert any(row.lower_case_mentions for row in actual)


def test_lowercasing_article_preserves_location(spark, folder):
    inputs = Inputs(spark, folder)
    original = inputs.articles.selectExpr(
        "struct(article_id, false AS lowered) AS article_id", "header", "detail"
    )
    lowercased = inputs.articles.selectExpr(
        "struct(article_id, true AS lowered)", "lower(header)", "lower(detail)"
    )
    rows = rows_of(
        enrich.locate_by_proper_nouns(
            original.union(lowercased), inputs.gazetteer, inputs.new_store()
        )
    )
    assert [place for _, place, _ in rows[::2]] == [place for _, place, _ in rows[1::2]]
    assert any(place for _, place, _ in rows) and all(
        mentions > 0 for _, place, mentions in rows[1::2] if place
    )


def test_each_footer_rule_excludes_dates_in_its_footer_line(spark):
    bodies = [
        "A fortnight ago.\nPrinted May 1 and May 1\n",
        "Due May 2.\nPublished in X, May 1",
        None,
    ]
    result = focus_time.compare_footer_rules(
        make_articles(spark, bodies, published=date(2024, 3, 20)), build_free_grammar()
    )
    march_6 = date(2024, 3, 6)
    published = date(2024, 3, 20)
    may_1 = date(2024, 5, 1)
    may_2 = date(2024, 5, 2)
    assert rows_of(result) == [
        (0, "position", 1, march_6, march_6),
        (0, "wording", 3, may_1, march_6),
        (1, "position", 1, may_1, may_1),
        (1, "wording", 1, may_2, may_2),
        (2, "position", 0, published, published),
        (2, "wording", 0, published, published),
    ]


def test_free_form_focus_time_counts_free_form_mentions(spark, folder):
    mentions = Counter(
        article
        for (article,) in rows_of(
            dates.free_form_date_mentions(spark, folder), "article_id"
        )
    )
    result = dates.free_form_focus_time(spark, folder).filter("footer_rule = 'wording'")
    articles = rows_of(Inputs(spark, folder).articles, "article_id")
    assert rows_of(result, "article_id", "mentions") == [
        (article, mentions[article]) for (article,) in articles
    ]


def test_extracted_records_match_individual_pipeline_steps(spark, larger):
    articles = scraped_csv.as_articles(
        scraped_csv.good_records(scraped_csv.parse_archive(larger.archive)), "file_path"
    )
    actual = {
        row[:2]: row
        for row in enrichment.extract_archive_records(spark, larger.folder).collect()
    }
    baseline = {
        tuple(key): place
        for key, place in places.find_article_locations(
            articles, larger.gazetteer
        ).collect()
    }
    assert (
        agreement_rate(
            {key: row.focus_location for key, row in actual.items()}, baseline
        )
        >= 0.85
    )

    tags = defaultdict(list)
    resolved_dates = focus_time.extract_resolved_dates(
        articles, build_free_grammar(), text.without_second_last_line
    )
    fields = ["section", "char_offset", "phrase", "tag_date"]
    for key, _, *tag in rows_of(resolved_dates, "article_id", "section_order", *fields):
        tags[tuple(key)].append(tuple(tag))
    topics = dict(
        rows_of(per_article_topics(articles, larger.lexicon), "article_id", "topics")
    )
    expected = articles.select(
        "article_id", "creation_date", text.without_second_last_line("detail")
    ).collect()
    assert len(expected) == len(actual)
    for key, published, body in expected:
        row, date_counts = actual[key := tuple(key)], Counter(
            tag[-1] for tag in tags[key]
        )
        day = min(
            date_counts, key=lambda day: (-date_counts[day], day), default=published
        )
        assert row[5:] == (
            (day, body, tags[key], topics[key]) if row.focus_location else (None,) * 4
        )


def test_disambiguates_places_by_district_then_province_then_name(spark, lexicon):
    elm_rows = [
        ("Elm", "A", "P"),
        ("ELM", "B", "P"),
        ("Elm", "B", "P"),
        ("Elm", "B", "Q"),
    ]
    raw_df = make_df(
        spark,
        tables.GAZETTEER_SCHEMA,
        [*elm_rows, ("Ash", "B", "P"), ("Oak", "C", "Q")],
    )
    gazetteer = Gazetteer.load(raw_df, lexicon)
    articles = make_articles(
        spark,
        ["Elm", "Elm Elm Oak", "Elm Elm Elm Oak Oak Ash", "Ash Ash Elm", "nowhere"],
    )
    scores = places.score_locations(
        places.extract_place_mentions(articles, gazetteer), gazetteer
    )
    assert rows_of(places.resolve_namesakes(scores, collect_areas_by_name(raw_df))) == [
        (0, "elm", 3, "P", "A", 0, 0),
        (1, "elm", 3, "Q", "B", 0, 1),
        (2, "elm", 3, "P", "B", 1, 1),
        (3, "ash", 1, "P", "B", 0, 0),
    ]
