"""Boundary tests for reports, using small inputs with hand-computed results."""

from collections import Counter
from datetime import date, timedelta

from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.terms import Corpus
from storyatlas.reports import coverage, matching, stories, themes
from storyatlas.sources import tables
from tests.support import make_articles, make_df, rows_of


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(offset)


def test_burst_requires_full_history_three_articles_and_three_times_the_mean(spark):
    counts = {
        "too early": {27: 9},
        "too few": {28: 2},
        "just enough": {0: 28, 28: 3},
        "just short": {0: 29, 28: 3},
        "long ago": {0: 99, 29: 3},
    }
    rows = [
        (place, day(offset))
        for place, days in counts.items()
        for offset in Counter(days).elements()
    ]
    located = make_df(
        spark,
        "focus_location string, publication_date date",
        [*rows, ("too few", None)],
    )
    assert rows_of(coverage.detect_place_bursts(located)) == [
        ("just enough", day(28), 3, 1),
        ("long ago", day(29), 3, 0),
    ]


def test_trending_terms_use_previous_calendar_week_as_baseline(spark, lexicon):
    rows = [
        (day(6), "flood"),
        (day(7), "flood flood tax"),
        (day(13), "flood dam"),
        (day(21), "flood"),
        (None, "tax"),
    ]
    schema = "article_id bigint, publication_date date, detail string"
    articles = make_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])
    assert rows_of(
        themes.get_trending_terms(articles, Corpus.fit(articles, lexicon))
    ) == [
        (day(7), 1, "dam", 1, 0, 2),
        (day(7), 2, "tax", 1, 0, 2),
        (day(7), 3, "flood", 2, 1, 1.5),
        (day(21), 1, "flood", 1, 0, 2),
    ]


def test_threads_link_articles_within_three_days_and_ignore_place_name_topics(
    spark, gazetteer
):
    rows = [
        ("lahore", 0, ["dam"]),
        ("lahore", 3, ["dam", "tax"]),
        ("lahore", 6, ["tax", "lahore"]),
    ]
    rows += [
        ("lahore", 10, ["tax"]),
        ("lahore", 6, ["lahore"]),
        ("karachi", 0, ["dam"]),
    ]
    schema = "article_id bigint, focus_location string, publication_date date, topics array<string>"
    located = make_df(
        spark,
        schema,
        [
            (n, place, day(offset), topics)
            for n, (place, offset, topics) in enumerate(rows)
        ],
    )
    threads = stories.story_threads(located, located, gazetteer)
    assert rows_of(
        threads,
        "article_id",
        "thread_id",
        "thread_size",
        "first_published",
        "last_published",
    ) == [
        *((n, 0, 3, day(0), day(6)) for n in range(3)),
        *((n, n, 1, day(rows[n][1]), day(rows[n][1])) for n in range(3, 6)),
    ]


def test_missing_days_include_both_ends_of_date_range(spark):
    days = {"full": [0, 1, 2, 3, 4], "ends": [0, 0, 4], "middle": [1, 3]}
    rows = [
        (section, day(offset))
        for section, offsets in days.items()
        for offset in offsets
    ]
    records = make_df(
        spark, "file_section string, folder_date date", [*rows, ("undated", None)]
    )
    assert rows_of(coverage.find_missing_days(records)) == [
        ("ends", day(1), day(3), 3),
        *(("middle", day(offset), day(offset), 1) for offset in (0, 2, 4)),
    ]


def test_region_rollup_counts_each_article_and_link_once(spark, lexicon):
    raw = make_df(
        spark,
        tables.GAZETTEER_SCHEMA,
        [("Elm", "A", "Q"), ("Elm", "B", "P"), ("Ash", "B", "P"), ("Oak", "B", "Q")],
    )
    rows = [("elm", "x"), ("elm", None), ("ash", "x"), ("oak", "y")]
    located = make_df(spark, "focus_location string, link string", rows)
    assert rows_of(
        coverage.build_region_rollup(located, Gazetteer.load(raw, lexicon))
    ) == [
        ("district", "P", "B", "", 3, 1, 0.75),
        ("district", "Q", "B", "", 1, 1, 0.25),
        ("place", "P", "B", "ash", 1, 1, 0.25),
        ("place", "P", "B", "elm", 2, 1, 0.5),
        ("place", "Q", "B", "oak", 1, 1, 0.25),
        ("province", "P", "", "", 3, 1, 0.75),
        ("province", "Q", "", "", 1, 1, 0.25),
        ("total", "", "", "", 4, 2, 1),
    ]


def test_sweep_reports_gained_lost_and_changed_locations_per_threshold(
    spark, gazetteer
):
    # The similarity ratios are 94 for Islamabd, 95 for Rawalpndi and 86 for Karachy.
    articles = make_articles(
        spark, ["Islamabd", "Rawalpndi", "Karachy Karachy Lahore", None]
    )
    assert rows_of(matching.sweep_thresholds(articles, gazetteer)) == [
        (85, 5, 3, 1, 0, 1),
        (90, 3, 3, 1, 0, 0),
        (95, 2, 2, 0, 0, 0),
        (100, 1, 1, 0, 1, 0),
    ]
