import random
from datetime import date

import pytest
import regex

from storyatlas.functions.dates import (
    STANDARD_GRAMMAR,
    parse_iso_date,
    build_free_grammar,
)
from storyatlas.operators import focus_time
from storyatlas.queries import dates as queries
from tests.support import make_articles, make_df, rows_of

FRIDAY = date(2023, 4, 7)


def resolve_date_phrases(spark, phrases, grammar=STANDARD_GRAMMAR, published=FRIDAY):
    mentions = focus_time.date_mentions(
        make_articles(spark, phrases, published=published), grammar
    )
    return {
        phrase: day and day.isoformat()
        for phrase, day in rows_of(mentions, "phrase", "tag_date")
    }


def test_resolves_standard_phrases(spark):
    expected = {
        "March 3rd, 2021": "2021-03-03",
        "03 SEPT 2020": "2020-09-03",
        "2023-01-15": "2023-01-15",
        "2023-13-15": None,
        "February 30, 2023": None,
        "Sep, 2022": "2022-09-01",
        "Feb 29": None,
        "11th may": "2023-05-11",
        "Friday": "2023-04-07",
        "Saturday": "2023-04-01",
        "tomorrow": "2023-04-08",
        "next week": "2023-04-14",
        "last year": "2022-04-07",
        "eleven days ago": "2023-03-27",
        "one month ago": "2023-03-07",
        "0 weeks ago": "2023-04-07",
        "in 2019": "2019-01-01",
    }
    assert resolve_date_phrases(spark, expected) == expected


def test_clamps_to_month_end_and_rejects_out_of_range_years(spark):
    assert resolve_date_phrases(spark, ["last month"], published=date(2024, 3, 31)) == {
        "last month": "2024-02-29"
    }
    expected = {"900 years ago": None, "May 1": "0900-05-01"}
    assert resolve_date_phrases(spark, expected, published=date(900, 1, 1)) == expected


def test_requires_explicit_year_when_publication_date_is_null(spark):
    expected = {"today": None, "May 1": None, "May 2020": "2020-05-01"}
    assert resolve_date_phrases(spark, expected, published=None) == expected


def test_grammar_can_be_restricted_to_selected_forms(spark):
    assert resolve_date_phrases(
        spark, ["today", "in 2020"], STANDARD_GRAMMAR.only("full", "year")
    ) == {"in 2020": "2020-01-01"}
    with pytest.raises(ValueError):
        STANDARD_GRAMMAR.only("century")


def test_resolves_free_form_phrases(spark):
    expected = {
        "03/04/2024": "2024-04-03",
        "12.25.2022": "2022-12-25",
        "31-02-2022": None,
        "2022/7/4": "2022-07-04",
        "in 2022-23": "2022-07-01",
        "FY24": "2023-07-01",
        "financial year 2021/2022": "2021-07-01",
        "Q3 2022": "2022-07-01",
        "second quarter of 2021": "2021-04-01",
        "5th of June": "2023-06-05",
        "1st of May, 2020": "2020-05-01",
        "mid-March": "2023-03-11",
        "late Jan 2020": "2020-01-21",
        "in May": "2023-05-01",
        "since November": "2022-11-01",
        "last April": "2022-04-01",
        "next March": "2024-03-01",
        "last Friday": "2023-03-31",
        "next Friday": "2023-04-14",
        "next Monday": "2023-04-10",
        "last weekend": "2023-04-01",
        "this weekend": "2023-04-08",
        "last night": "2023-04-06",
        "tonight": "2023-04-07",
        "day after tomorrow": "2023-04-09",
        "this month": "2023-04-01",
        "last decade": "2013-04-07",
        "a fortnight ago": "2023-03-24",
        "a couple of days back": "2023-04-05",
        "in three weeks": "2023-04-28",
        "2 months from now": "2023-06-07",
    }
    assert resolve_date_phrases(spark, expected, build_free_grammar()) == expected
    us_dates = {"03/04/2024": "2024-03-04", "FY 2024": "2023-10-01"}
    assert (
        resolve_date_phrases(
            spark, us_dates, build_free_grammar(day_first=False, fiscal_start_month=10)
        )
        == us_dates
    )


def test_free_grammar_preserves_exact_dates_and_ignores_verbs(spark):
    texts = ["It may rain", "on May 5, 2020", "in March 2021", "in 2020-01-15"]
    assert set(resolve_date_phrases(spark, texts, build_free_grammar())) == {
        "May 5, 2020",
        "March 2021",
        "2020-01-15",
    }


def test_free_form_mentions_are_strict_superset_of_standard_mentions(spark, folder):
    standard = queries.resolve_dates(spark, folder)
    free_form = queries.free_form_date_mentions(spark, folder)
    assert set(rows_of(standard)) < set(rows_of(free_form))


@pytest.mark.parametrize(
    "grammar", [STANDARD_GRAMMAR, build_free_grammar()], ids=["standard", "free"]
)
def test_phrases_and_offsets_match_reference_regex(spark, grammar):
    rng = random.Random(1)
    words = sorted(
        {
            word
            for form in grammar.forms
            for word in regex.findall("[a-z]+", form.pattern)
        }
    )
    words += 6 * [
        "1",
        "22nd",
        "2020",
        "2020-01-05",
        "days ago",
        "May",
        "#",
        "\N{CAMERA}",
        "\U00010400",
        "é",
    ]
    separators = [" "] * 9 + ["", "-", ", "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(400))
        for _ in range(60)
    ]
    forms = "|".join(form.pattern for form in grammar.forms)
    pattern = regex.compile(
        rf"(?i)(?<![\p{{L}}\p{{N}}_])(?:{forms})(?![\p{{L}}\p{{N}}_])"
    )
    mentions = focus_time.date_mentions(make_articles(spark, texts), grammar)
    assert rows_of(mentions, "article_id", "char_offset", "phrase") == [
        (index, match.start(), match[0])
        for index, text in enumerate(texts)
        for match in pattern.finditer(text)
    ]


def test_selects_focus_time_by_frequency_and_by_position(spark):
    cases = [
        (None, "Due May 11 or March 25", "2023-03-25", "2023-05-11"),
        ("Poll on May 11", "Held March 25 and March 25", "2023-03-25", "2023-05-11"),
        ("May 11 poll", None, "2023-05-11", "2023-05-11"),
        (None, "Due February 30, 2023", "2023-04-07", "2023-04-07"),
        (
            None,
            "No date.\nPublished in Example, April 9th, 2023\n",
            "2023-04-07",
            "2023-04-07",
        ),
    ]
    articles = make_df(
        spark,
        "article_id int, header string, summary string, detail string, publication_date date",
        [
            (index, header, None, body, FRIDAY)
            for index, (header, body, _, _) in enumerate(cases)
        ],
    )
    for column, rule in ((2, focus_time.by_frequency), (3, focus_time.by_position)):
        result = focus_time.with_focus_time(
            articles, focus_time.compute_focus_times(articles, rule)
        )
        assert [str(day) for _, day in rows_of(result, "article_id", "focus_time")] == [
            case[column] for case in cases
        ]


def test_parse_iso_date_is_strict(spark):
    values = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        None,
    ]
    dates = make_articles(spark, values).select(
        "article_id", parse_iso_date("detail").alias("day")
    )
    assert [day for _, day in rows_of(dates)] == [date(2024, 2, 29)] + [None] * 6
